SELECT customer_key, count(DISTINCT order_key) AS order_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM fct_orders
GROUP BY customer_key
