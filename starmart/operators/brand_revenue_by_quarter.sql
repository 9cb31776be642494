SELECT p.brand, CAST(date_trunc('quarter', l.order_date) AS DATE) AS order_quarter,
       count(*) AS line_count,
       CAST(sum(l.quantity) AS DECIMAL(22,2)) AS total_quantity,
       CAST(sum(l.net_revenue) AS DECIMAL(38,4)) AS net_revenue
FROM line_fact l
LEFT JOIN dim_parts p ON l.part_key = p.part_key
GROUP BY p.brand, CAST(date_trunc('quarter', l.order_date) AS DATE)
