SELECT part_key, count(*) AS estimated_lines
FROM stg_lineitems
WHERE part_key IS NOT NULL
GROUP BY part_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM stg_lineitems)
