SELECT market_segment, order_quarter,
       count(DISTINCT order_key) AS order_count,
       count(DISTINCT customer_key) AS customer_count,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM orders_paired
GROUP BY market_segment, order_quarter
