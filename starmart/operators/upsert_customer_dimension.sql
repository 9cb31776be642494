SELECT c.customer_key, c.customer_name, c.customer_address, c.customer_phone, c.account_balance,
       c.market_segment, d.nation_name, d.region_name
FROM (
    SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
           c_nationkey AS nation_key, c_phone AS customer_phone, c_acctbal AS account_balance,
           c_mktsegment AS market_segment,
           row_number() OVER (PARTITION BY c_custkey ORDER BY c_loaded_at DESC) AS rn
    FROM raw_customer
    WHERE c_custkey IS NOT NULL
) c
LEFT JOIN dim_nations d ON c.nation_key = d.nation_key
WHERE c.rn = 1
