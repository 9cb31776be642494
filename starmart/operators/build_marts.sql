SELECT 'dim_nations' AS mart, count(*) AS row_count FROM dim_nations
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_suppliers', count(*) FROM dim_suppliers
UNION ALL SELECT 'dim_parts', count(*) FROM dim_parts
UNION ALL SELECT 'fct_order_line_items', count(*) FROM line_fact
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
UNION ALL SELECT 'mart_sales_by_nation_quarter', count(*) FROM sales_report
UNION ALL SELECT 'mart_part_supply_by_nation', count(*) FROM mart_part_supply_by_nation
