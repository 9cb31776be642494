SELECT part_key, region_name, supplier_count, total_available_quantity, min_supply_cost,
       CASE WHEN cost_n = 0 THEN NULL
            ELSE CAST(CAST(sign(cost_sum) * ((abs(CAST(cost_sum * 100 AS HUGEINT)) * 20000 + cost_n)
                      // (2 * cost_n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6))
       END AS avg_supply_cost,
       max_supply_cost
FROM (
    SELECT part_key, region_name,
           count(DISTINCT supplier_key) AS supplier_count,
           CAST(sum(available_quantity) AS BIGINT) AS total_available_quantity,
           min(supply_cost) AS min_supply_cost, sum(supply_cost) AS cost_sum, count(supply_cost) AS cost_n,
           max(supply_cost) AS max_supply_cost
    FROM int_partsupp_enriched
    GROUP BY part_key, region_name
) g
