SELECT region_name, order_quarter, order_count, customer_count, net_revenue, gross_revenue,
       CASE WHEN order_count = 0 OR net_revenue IS NULL THEN NULL
            ELSE CAST(CAST(sign(net_revenue) * ((abs(CAST(net_revenue * 10000 AS HUGEINT)) * 200 + order_count)
                      // (2 * order_count)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6))
       END AS avg_order_value
FROM (
    SELECT region_name, order_quarter,
           count(DISTINCT order_key) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
           CAST(sum(gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
    FROM orders_paired
    GROUP BY region_name, order_quarter
) g
