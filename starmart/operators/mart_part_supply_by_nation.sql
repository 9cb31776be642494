SELECT part_key, part_name, brand, part_type, nation_name, region_name, supplier_count,
       total_available_quantity, min_supply_cost, CAST(avg_supply_cost AS DECIMAL(16,6)) AS avg_supply_cost,
       max_supply_cost
FROM mart_part_supply_by_nation
ORDER BY part_key, nation_name
