SELECT * FROM (
    WITH held AS (SELECT DISTINCT order_key, part_key FROM stg_lineitems WHERE order_key IS NOT NULL),
    parts AS (SELECT part_key, count(*) AS orders FROM held GROUP BY part_key),
    pairs AS (
        SELECT a.part_key, b.part_key AS other_part_key, count(*) AS order_count
        FROM held a JOIN held b ON a.order_key = b.order_key AND a.part_key <> b.part_key
        GROUP BY a.part_key, b.part_key HAVING count(*) >= 3
    )
    SELECT p.part_key, p.other_part_key, p.order_count, p.order_count / a.orders AS confidence,
           (p.order_count / a.orders) / (b.orders / (SELECT count(DISTINCT order_key) FROM held)) AS lift
    FROM pairs p JOIN parts a ON p.part_key = a.part_key JOIN parts b ON p.other_part_key = b.part_key
) AS together
