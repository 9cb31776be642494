SELECT nation_name, region_name, order_quarter, net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY nation_name, region_name ORDER BY order_quarter
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4))
           AS cumulative_net_revenue
FROM sales_report
WHERE order_quarter IS NOT NULL
