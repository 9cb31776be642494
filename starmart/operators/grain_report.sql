SELECT 'stg_customers' AS model, 'customer_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT customer_key, count(*) AS n FROM stg_customers GROUP BY customer_key) g
UNION ALL
SELECT 'stg_orders' AS model, 'order_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_key, count(*) AS n FROM stg_orders GROUP BY order_key) g
UNION ALL
SELECT 'stg_lineitems' AS model, 'order_key,line_number' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_key, line_number, count(*) AS n FROM stg_lineitems GROUP BY order_key, line_number) g
UNION ALL
SELECT 'stg_nations' AS model, 'nation_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT nation_key, count(*) AS n FROM stg_nations GROUP BY nation_key) g
UNION ALL
SELECT 'stg_regions' AS model, 'region_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT region_key, count(*) AS n FROM stg_regions GROUP BY region_key) g
UNION ALL
SELECT 'stg_suppliers' AS model, 'supplier_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT supplier_key, count(*) AS n FROM stg_suppliers GROUP BY supplier_key) g
UNION ALL
SELECT 'stg_parts' AS model, 'part_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT part_key, count(*) AS n FROM stg_parts GROUP BY part_key) g
UNION ALL
SELECT 'stg_partsupps' AS model, 'part_key,supplier_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT part_key, supplier_key, count(*) AS n FROM stg_partsupps GROUP BY part_key, supplier_key) g
UNION ALL
SELECT 'int_lineitem_revenue' AS model, 'order_key,line_number' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_key, line_number, count(*) AS n FROM int_lineitem_revenue GROUP BY order_key, line_number) g
UNION ALL
SELECT 'int_order_line_items_joined' AS model, 'order_key,line_number' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_key, line_number, count(*) AS n FROM line_fact GROUP BY order_key, line_number) g
UNION ALL
SELECT 'int_partsupp_enriched' AS model, 'part_key,supplier_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT part_key, supplier_key, count(*) AS n FROM int_partsupp_enriched GROUP BY part_key, supplier_key) g
UNION ALL
SELECT 'dim_nations' AS model, 'nation_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT nation_key, count(*) AS n FROM dim_nations GROUP BY nation_key) g
UNION ALL
SELECT 'dim_customers' AS model, 'customer_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT customer_key, count(*) AS n FROM dim_customers GROUP BY customer_key) g
UNION ALL
SELECT 'dim_suppliers' AS model, 'supplier_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT supplier_key, count(*) AS n FROM dim_suppliers GROUP BY supplier_key) g
UNION ALL
SELECT 'dim_parts' AS model, 'part_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT part_key, count(*) AS n FROM dim_parts GROUP BY part_key) g
UNION ALL
SELECT 'fct_order_line_items' AS model, 'order_key,line_number' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_key, line_number, count(*) AS n FROM line_fact GROUP BY order_key, line_number) g
UNION ALL
SELECT 'fct_orders' AS model, 'order_key' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_key, count(*) AS n FROM fct_orders GROUP BY order_key) g
UNION ALL
SELECT 'mart_sales_by_nation_quarter' AS model, 'nation_name,region_name,order_quarter' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT nation_name, region_name, order_quarter, count(*) AS n FROM sales_report GROUP BY nation_name, region_name, order_quarter) g
UNION ALL
SELECT 'mart_part_supply_by_nation' AS model, 'part_key,nation_name,region_name' AS grain,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT part_key, nation_name, region_name, count(*) AS n FROM mart_part_supply_by_nation GROUP BY part_key, nation_name, region_name) g
