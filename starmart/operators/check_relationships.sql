SELECT link, CAST(child_key AS BIGINT) AS child_key, count(*) AS child_rows
FROM (
    SELECT 'lines_orders' AS link, order_key AS child_key FROM stg_lineitems c
    WHERE order_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_key = c.order_key)
    UNION ALL
    SELECT 'lines_parts', part_key FROM stg_lineitems c
    WHERE part_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_parts p WHERE p.part_key = c.part_key)
    UNION ALL
    SELECT 'lines_suppliers', supplier_key FROM stg_lineitems c
    WHERE supplier_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_suppliers p WHERE p.supplier_key = c.supplier_key)
    UNION ALL
    SELECT 'orders_customers', customer_key FROM stg_orders c
    WHERE customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_key = c.customer_key)
    UNION ALL
    SELECT 'customers_nations', nation_key FROM stg_customers c
    WHERE nation_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_nations p WHERE p.nation_key = c.nation_key)
    UNION ALL
    SELECT 'suppliers_nations', nation_key FROM stg_suppliers c
    WHERE nation_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_nations p WHERE p.nation_key = c.nation_key)
    UNION ALL
    SELECT 'nations_regions', region_key FROM stg_nations c
    WHERE region_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_regions p WHERE p.region_key = c.region_key)
    UNION ALL
    SELECT 'offers_parts', part_key FROM stg_partsupps c
    WHERE part_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_parts p WHERE p.part_key = c.part_key)
    UNION ALL
    SELECT 'offers_suppliers', supplier_key FROM stg_partsupps c
    WHERE supplier_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_suppliers p WHERE p.supplier_key = c.supplier_key)
) orphans
GROUP BY link, child_key
