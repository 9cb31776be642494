SELECT c.cohort_quarter, CAST(date_trunc('quarter', f.order_date) AS DATE) AS order_quarter,
       count(DISTINCT f.customer_key) AS active_customers,
       CAST(sum(f.net_revenue) AS DECIMAL(38,4)) AS net_revenue
FROM fct_orders f
JOIN (
    SELECT customer_key, CAST(date_trunc('quarter', min(order_date)) AS DATE) AS cohort_quarter
    FROM fct_orders
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
) c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY c.cohort_quarter, CAST(date_trunc('quarter', f.order_date) AS DATE)
