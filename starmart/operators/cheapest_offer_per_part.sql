SELECT e.part_key, e.supplier_key, e.supply_cost, e.supplier_name, e.nation_name, e.region_name
FROM int_partsupp_enriched e
JOIN (
    SELECT part_key, min(supply_cost) AS lowest
    FROM int_partsupp_enriched
    WHERE part_key IS NOT NULL AND supply_cost IS NOT NULL
    GROUP BY part_key
) m ON e.part_key = m.part_key AND e.supply_cost = m.lowest
