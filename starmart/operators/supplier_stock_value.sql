SELECT supplier_key, count(*) AS offer_count,
       CAST(sum(available_quantity) AS BIGINT) AS total_available_quantity,
       CAST(sum(CAST(available_quantity AS DECIMAL(20,0)) * supply_cost)
            FILTER (WHERE available_quantity IS NOT NULL AND supply_cost IS NOT NULL) AS DECIMAL(38,2)) AS stock_value
FROM stg_partsupps
WHERE supplier_key IS NOT NULL
GROUP BY supplier_key
