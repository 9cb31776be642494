SELECT l.supplier_key,
       count(*) AS line_count,
       CAST(sum(l.net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       count(*) FILTER (WHERE c.offer_cost IS NOT NULL AND l.quantity IS NOT NULL AND l.net_revenue IS NOT NULL)
           AS costed_lines,
       CAST(sum(l.quantity * c.offer_cost)
            FILTER (WHERE c.offer_cost IS NOT NULL AND l.quantity IS NOT NULL AND l.net_revenue IS NOT NULL)
            AS DECIMAL(38,4)) AS supply_cost_total,
       CAST(sum(l.net_revenue - l.quantity * c.offer_cost)
            FILTER (WHERE c.offer_cost IS NOT NULL AND l.quantity IS NOT NULL AND l.net_revenue IS NOT NULL)
            AS DECIMAL(38,4)) AS margin
FROM line_fact l
LEFT JOIN (
    SELECT part_key, supplier_key, min(supply_cost) AS offer_cost
    FROM stg_partsupps
    WHERE supply_cost IS NOT NULL
    GROUP BY part_key, supplier_key
) c ON l.part_key = c.part_key AND l.supplier_key = c.supplier_key
WHERE l.supplier_key IS NOT NULL
GROUP BY l.supplier_key
