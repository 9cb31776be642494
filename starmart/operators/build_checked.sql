SELECT 'stg_customers' AS model, 'not_null' AS test, 'customer_key' AS column_name,
       count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM stg_customers
UNION ALL
SELECT 'stg_customers', 'unique', 'customer_key',
       (SELECT count(*) FROM (SELECT customer_key FROM stg_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_orders' AS model, 'not_null' AS test, 'order_key' AS column_name,
       count(*) FILTER (WHERE order_key IS NULL) AS failures FROM stg_orders
UNION ALL
SELECT 'stg_orders', 'unique', 'order_key',
       (SELECT count(*) FROM (SELECT order_key FROM stg_orders WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_lineitems' AS model, 'not_null' AS test, 'order_key' AS column_name,
       count(*) FILTER (WHERE order_key IS NULL) AS failures FROM stg_lineitems
UNION ALL
SELECT 'stg_nations' AS model, 'not_null' AS test, 'nation_key' AS column_name,
       count(*) FILTER (WHERE nation_key IS NULL) AS failures FROM stg_nations
UNION ALL
SELECT 'stg_nations', 'unique', 'nation_key',
       (SELECT count(*) FROM (SELECT nation_key FROM stg_nations WHERE nation_key IS NOT NULL GROUP BY nation_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_regions' AS model, 'not_null' AS test, 'region_key' AS column_name,
       count(*) FILTER (WHERE region_key IS NULL) AS failures FROM stg_regions
UNION ALL
SELECT 'stg_regions', 'unique', 'region_key',
       (SELECT count(*) FROM (SELECT region_key FROM stg_regions WHERE region_key IS NOT NULL GROUP BY region_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_suppliers' AS model, 'not_null' AS test, 'supplier_key' AS column_name,
       count(*) FILTER (WHERE supplier_key IS NULL) AS failures FROM stg_suppliers
UNION ALL
SELECT 'stg_suppliers', 'unique', 'supplier_key',
       (SELECT count(*) FROM (SELECT supplier_key FROM stg_suppliers WHERE supplier_key IS NOT NULL GROUP BY supplier_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'stg_parts' AS model, 'not_null' AS test, 'part_key' AS column_name,
       count(*) FILTER (WHERE part_key IS NULL) AS failures FROM stg_parts
UNION ALL
SELECT 'stg_parts', 'unique', 'part_key',
       (SELECT count(*) FROM (SELECT part_key FROM stg_parts WHERE part_key IS NOT NULL GROUP BY part_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'int_lineitem_revenue' AS model, 'not_null' AS test, 'order_key' AS column_name,
       count(*) FILTER (WHERE order_key IS NULL) AS failures FROM int_lineitem_revenue
UNION ALL
SELECT 'int_lineitem_revenue' AS model, 'not_null' AS test, 'line_number' AS column_name,
       count(*) FILTER (WHERE line_number IS NULL) AS failures FROM int_lineitem_revenue
UNION ALL
SELECT 'int_order_line_items_joined' AS model, 'not_null' AS test, 'order_key' AS column_name,
       count(*) FILTER (WHERE order_key IS NULL) AS failures FROM line_fact
UNION ALL
SELECT 'int_order_line_items_joined' AS model, 'not_null' AS test, 'line_number' AS column_name,
       count(*) FILTER (WHERE line_number IS NULL) AS failures FROM line_fact
UNION ALL
SELECT 'int_partsupp_enriched' AS model, 'not_null' AS test, 'part_key' AS column_name,
       count(*) FILTER (WHERE part_key IS NULL) AS failures FROM int_partsupp_enriched
UNION ALL
SELECT 'int_partsupp_enriched' AS model, 'not_null' AS test, 'supplier_key' AS column_name,
       count(*) FILTER (WHERE supplier_key IS NULL) AS failures FROM int_partsupp_enriched
UNION ALL
SELECT 'dim_nations' AS model, 'not_null' AS test, 'nation_key' AS column_name,
       count(*) FILTER (WHERE nation_key IS NULL) AS failures FROM dim_nations
UNION ALL
SELECT 'dim_nations', 'unique', 'nation_key',
       (SELECT count(*) FROM (SELECT nation_key FROM dim_nations WHERE nation_key IS NOT NULL GROUP BY nation_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'dim_customers' AS model, 'not_null' AS test, 'customer_key' AS column_name,
       count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_customers', 'unique', 'customer_key',
       (SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'dim_suppliers' AS model, 'not_null' AS test, 'supplier_key' AS column_name,
       count(*) FILTER (WHERE supplier_key IS NULL) AS failures FROM dim_suppliers
UNION ALL
SELECT 'dim_suppliers', 'unique', 'supplier_key',
       (SELECT count(*) FROM (SELECT supplier_key FROM dim_suppliers WHERE supplier_key IS NOT NULL GROUP BY supplier_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'dim_parts' AS model, 'not_null' AS test, 'part_key' AS column_name,
       count(*) FILTER (WHERE part_key IS NULL) AS failures FROM dim_parts
UNION ALL
SELECT 'dim_parts', 'unique', 'part_key',
       (SELECT count(*) FROM (SELECT part_key FROM dim_parts WHERE part_key IS NOT NULL GROUP BY part_key HAVING count(*) > 1) d)
UNION ALL
SELECT 'fct_order_line_items' AS model, 'not_null' AS test, 'order_key' AS column_name,
       count(*) FILTER (WHERE order_key IS NULL) AS failures FROM line_fact
UNION ALL
SELECT 'fct_order_line_items' AS model, 'not_null' AS test, 'line_number' AS column_name,
       count(*) FILTER (WHERE line_number IS NULL) AS failures FROM line_fact
UNION ALL
SELECT 'fct_orders' AS model, 'not_null' AS test, 'order_key' AS column_name,
       count(*) FILTER (WHERE order_key IS NULL) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders', 'unique', 'order_key',
       (SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1) d)
