SELECT s.nation_name, s.region_name, CAST(date_trunc('quarter', l.order_date) AS DATE) AS order_quarter,
       count(*) AS line_count,
       count(DISTINCT l.supplier_key) AS supplier_count,
       CAST(sum(l.net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(l.gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM line_fact l
LEFT JOIN dim_suppliers s ON l.supplier_key = s.supplier_key
GROUP BY s.nation_name, s.region_name, CAST(date_trunc('quarter', l.order_date) AS DATE)
