SELECT nation_name, region_name, order_quarter, order_count, customer_count, net_revenue, gross_revenue,
       CAST(avg_order_value AS DECIMAL(38,6)) AS avg_order_value
FROM mart_sales_by_nation_quarter
