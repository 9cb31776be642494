SELECT o_orderkey AS order_key, versions,
       first_loaded_at, latest_loaded_at, first_status, latest_status,
       first_total_price, latest_total_price, first_customer_key, latest_customer_key
FROM (
    SELECT o_orderkey,
           count(DISTINCT o_loaded_at) OVER (PARTITION BY o_orderkey) AS versions,
           first_value(o_loaded_at) OVER w_first AS first_loaded_at,
           first_value(o_orderstatus) OVER w_first AS first_status,
           first_value(o_totalprice) OVER w_first AS first_total_price,
           first_value(o_custkey) OVER w_first AS first_customer_key,
           first_value(o_loaded_at) OVER w_last AS latest_loaded_at,
           first_value(o_orderstatus) OVER w_last AS latest_status,
           first_value(o_totalprice) OVER w_last AS latest_total_price,
           first_value(o_custkey) OVER w_last AS latest_customer_key,
           row_number() OVER w_first AS rn
    FROM raw_orders
    WHERE o_orderkey IS NOT NULL
    WINDOW w_first AS (PARTITION BY o_orderkey
                       ORDER BY o_loaded_at ASC, o_orderstatus ASC NULLS FIRST, o_totalprice ASC NULLS FIRST,
                                o_orderdate ASC NULLS FIRST, o_custkey ASC NULLS FIRST, o_orderpriority ASC NULLS FIRST,
                                o_clerk ASC NULLS FIRST, o_shippriority ASC NULLS FIRST, o_comment ASC NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
           w_last AS (PARTITION BY o_orderkey
                      ORDER BY o_loaded_at DESC, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST,
                               o_orderdate DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderpriority DESC NULLS LAST,
                               o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) v
WHERE rn = 1 AND versions > 1
