SELECT nation_name, CAST(customer_rank AS INTEGER) AS customer_rank, customer_key, net_revenue
FROM (
    SELECT nation_name, customer_key, net_revenue,
           row_number() OVER (PARTITION BY nation_name ORDER BY net_revenue DESC NULLS LAST, customer_key ASC)
               AS customer_rank
    FROM (
        SELECT nation_name, customer_key, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue
        FROM orders_paired
        WHERE customer_key IS NOT NULL
        GROUP BY nation_name, customer_key
    ) r
) ranked
WHERE customer_rank <= 10
