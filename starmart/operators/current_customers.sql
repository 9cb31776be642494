SELECT customer_key, customer_name, customer_address, nation_key, customer_phone, account_balance,
       market_segment, customer_comment, loaded_at
FROM (
    SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
           c_nationkey AS nation_key, c_phone AS customer_phone, c_acctbal AS account_balance,
           c_mktsegment AS market_segment, c_comment AS customer_comment, c_loaded_at AS loaded_at,
           row_number() OVER (PARTITION BY c_custkey ORDER BY c_loaded_at DESC) AS rn
    FROM raw_customer
    WHERE c_custkey IS NOT NULL
) v
WHERE rn = 1
