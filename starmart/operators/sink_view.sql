SELECT 'stg_customers' AS view_name, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
UNION ALL SELECT 'stg_lineitems', count(*) FROM stg_lineitems
UNION ALL SELECT 'stg_nations', count(*) FROM stg_nations
UNION ALL SELECT 'stg_regions', count(*) FROM stg_regions
UNION ALL SELECT 'stg_suppliers', count(*) FROM stg_suppliers
UNION ALL SELECT 'stg_parts', count(*) FROM stg_parts
UNION ALL SELECT 'stg_partsupps', count(*) FROM stg_partsupps
UNION ALL SELECT 'int_lineitem_revenue', count(*) FROM int_lineitem_revenue
UNION ALL SELECT 'int_order_line_items_joined', count(*) FROM line_fact
UNION ALL SELECT 'int_partsupp_enriched', count(*) FROM int_partsupp_enriched
