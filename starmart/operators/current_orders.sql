SELECT order_key, customer_key, order_status, total_price, order_date, order_priority, clerk_name,
       ship_priority, order_comment, loaded_at
FROM (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
           o_totalprice AS total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk_name, o_shippriority AS ship_priority, o_comment AS order_comment,
           o_loaded_at AS loaded_at,
           row_number() OVER (
               PARTITION BY o_orderkey
               ORDER BY o_loaded_at DESC, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST,
                        o_orderdate DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderpriority DESC NULLS LAST,
                        o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST
           ) AS rn
    FROM raw_orders
    WHERE o_orderkey IS NOT NULL
) v
WHERE rn = 1
