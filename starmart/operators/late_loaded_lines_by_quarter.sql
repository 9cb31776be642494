SELECT CAST(date_trunc('quarter', l_shipdate) AS DATE) AS ship_quarter,
       count(*) AS line_count,
       count(*) FILTER (WHERE l_shipdate IS NOT NULL
                          AND l_loaded_at > CAST(l_shipdate AS TIMESTAMP) + INTERVAL 30 DAY) AS late_lines,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(26,4))) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(26,4)))
            FILTER (WHERE l_shipdate IS NOT NULL
                      AND l_loaded_at > CAST(l_shipdate AS TIMESTAMP) + INTERVAL 30 DAY) AS DECIMAL(38,4))
           AS late_net_revenue
FROM raw_lineitem
GROUP BY CAST(date_trunc('quarter', l_shipdate) AS DATE)
