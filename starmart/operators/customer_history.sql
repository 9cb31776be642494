SELECT * FROM (
    WITH versions AS (
        SELECT DISTINCT c_custkey AS customer_key, c_loaded_at AS valid_from, c_name AS customer_name,
               c_acctbal AS account_balance, c_mktsegment AS market_segment, c_nationkey AS nation_key
        FROM raw_customer
    ),
    periods AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY customer_key ORDER BY valid_from) AS valid_to
        FROM versions
    ),
    placed AS (
        SELECT o.order_key, o.customer_key, o.net_revenue,
               coalesce((SELECT max(v.valid_from) FROM versions v
                         WHERE v.customer_key = o.customer_key AND CAST(v.valid_from AS DATE) <= o.order_date),
                        (SELECT min(v.valid_from) FROM versions v WHERE v.customer_key = o.customer_key)) AS valid_from
        FROM fct_orders o
        WHERE o.order_date IS NOT NULL
    ),
    totals AS (
        SELECT customer_key, valid_from, count(DISTINCT order_key) AS order_count,
               CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue
        FROM placed GROUP BY customer_key, valid_from
    )
    SELECT p.customer_key, p.valid_from, p.valid_to, p.customer_name, p.account_balance, p.market_segment,
           d.nation_name, d.region_name, coalesce(t.order_count, 0) AS order_count, t.net_revenue
    FROM periods p
    LEFT JOIN dim_nations d ON p.nation_key = d.nation_key
    LEFT JOIN totals t ON p.customer_key = t.customer_key AND p.valid_from = t.valid_from
) AS history
