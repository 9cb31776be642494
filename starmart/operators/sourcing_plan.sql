SELECT * FROM (
    WITH needs AS (
        SELECT part_key, CAST(sum(quantity) AS DECIMAL(22,2)) AS need
        FROM stg_lineitems WHERE line_status = 'O' GROUP BY part_key HAVING sum(quantity) > 0
    ),
    offers AS (
        SELECT p.part_key, p.supplier_key, p.supply_cost, n.need, CAST(p.available_quantity AS DECIMAL(22,2)) AS units,
               sum(CAST(p.available_quantity AS DECIMAL(22,2))) OVER (
                   PARTITION BY p.part_key ORDER BY p.supply_cost, p.supplier_key, p.available_quantity, p.rn
                   ROWS UNBOUNDED PRECEDING) AS reached
        FROM (SELECT *, row_number() OVER () AS rn FROM stg_partsupps
              WHERE supply_cost IS NOT NULL AND available_quantity > 0) p
        JOIN needs n ON p.part_key = n.part_key
    ),
    taken AS (
        SELECT part_key, supplier_key, supply_cost, least(units, need - (reached - units)) AS planned
        FROM offers WHERE reached - units < need
    ),
    short AS (
        SELECT n.part_key, n.need - coalesce(t.planned, 0) AS open
        FROM needs n LEFT JOIN (SELECT part_key, sum(planned) AS planned FROM taken GROUP BY part_key) t
        ON n.part_key = t.part_key
    )
    SELECT part_key, supplier_key, CAST(sum(planned) AS DECIMAL(22,2)) AS planned_quantity,
           CAST(sum(planned * supply_cost) AS DECIMAL(38,4)) AS planned_cost
    FROM taken GROUP BY part_key, supplier_key
    UNION ALL
    SELECT part_key, NULL, CAST(open AS DECIMAL(22,2)), NULL FROM short WHERE open > 0
) AS plan
