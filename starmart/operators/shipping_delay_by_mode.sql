SELECT ship_mode,
       count(*) AS line_count,
       count(*) FILTER (WHERE receipt_date IS NOT NULL AND commit_date IS NOT NULL AND receipt_date > commit_date)
           AS late_lines,
       avg(CAST(receipt_date - ship_date AS DOUBLE))
           FILTER (WHERE receipt_date IS NOT NULL AND ship_date IS NOT NULL) AS avg_transit_days
FROM stg_lineitems
GROUP BY ship_mode
