SELECT order_key, line_number, count(*) AS n
FROM line_fact
GROUP BY order_key, line_number
HAVING count(*) > 1
