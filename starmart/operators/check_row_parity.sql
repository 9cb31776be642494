SELECT 'int_order_line_items_joined' AS model, (SELECT count(*) FROM stg_lineitems) AS input_rows,
       (SELECT count(*) FROM line_fact) AS output_rows
UNION ALL
SELECT 'int_partsupp_enriched', (SELECT count(*) FROM stg_partsupps), (SELECT count(*) FROM int_partsupp_enriched)
UNION ALL
SELECT 'dim_nations', (SELECT count(*) FROM stg_nations), (SELECT count(*) FROM dim_nations)
UNION ALL
SELECT 'dim_customers', (SELECT count(*) FROM stg_customers), (SELECT count(*) FROM dim_customers)
UNION ALL
SELECT 'dim_suppliers', (SELECT count(*) FROM stg_suppliers), (SELECT count(*) FROM dim_suppliers)
UNION ALL
SELECT 'fct_orders', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM fct_orders)
