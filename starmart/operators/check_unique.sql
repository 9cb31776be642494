SELECT customer_key, count(*) AS n
FROM stg_customers
WHERE customer_key IS NOT NULL
GROUP BY customer_key
HAVING count(*) > 1
