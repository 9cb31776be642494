SELECT l_partkey AS ps_partkey, l_suppkey AS ps_suppkey,
       CAST(trunc(sum(l_quantity)) AS BIGINT) AS ps_availqty,
       CAST(CAST(min(CASE WHEN l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_quantity <> 0
                          THEN (CAST(l_extendedprice * 100 AS BIGINT) * 100) // CAST(l_quantity * 100 AS BIGINT)
                     END) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(12,2)) AS ps_supplycost,
       CAST(NULL AS VARCHAR) AS ps_comment
FROM raw_lineitem
GROUP BY l_partkey, l_suppkey
