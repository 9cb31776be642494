SELECT l.order_key, l.line_number, o.customer_key, l.part_key, l.supplier_key, o.order_date, o.order_status,
       o.order_priority, l.quantity, l.extended_price, l.discount_pct, l.tax_pct, l.return_flag, l.line_status,
       l.ship_date, CAST(l.extended_price * (1 - l.discount_pct) AS DECIMAL(26,4)) AS net_revenue,
       CAST(l.extended_price * (1 - l.discount_pct) * (1 + l.tax_pct) AS DECIMAL(38,6)) AS gross_revenue,
       l.loaded_at
FROM (
    SELECT l_orderkey AS order_key, l_linenumber AS line_number, l_partkey AS part_key, l_suppkey AS supplier_key,
           l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount_pct, l_tax AS tax_pct,
           l_returnflag AS return_flag, l_linestatus AS line_status, l_shipdate AS ship_date,
           l_loaded_at AS loaded_at
    FROM raw_lineitem
) l
LEFT JOIN stg_orders o ON l.order_key = o.order_key
