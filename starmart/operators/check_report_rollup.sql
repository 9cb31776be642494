SELECT coalesce(f.q, r.q) AS order_quarter, f.fact_order_count, r.report_order_count,
       f.fact_net_revenue, r.report_net_revenue
FROM (
    SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS q, count(DISTINCT order_key) AS fact_order_count,
           CAST(sum(net_revenue) AS DECIMAL(38,4)) AS fact_net_revenue
    FROM fct_orders GROUP BY 1
) f
FULL OUTER JOIN (
    SELECT order_quarter AS q, CAST(sum(order_count) AS BIGINT) AS report_order_count,
           CAST(sum(net_revenue) AS DECIMAL(38,4)) AS report_net_revenue
    FROM sales_report GROUP BY 1
) r ON f.q IS NOT DISTINCT FROM r.q
WHERE f.fact_order_count IS DISTINCT FROM r.report_order_count
   OR f.fact_net_revenue IS DISTINCT FROM r.report_net_revenue
