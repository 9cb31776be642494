SELECT order_key, count(*) AS line_item_count,
       CAST(sum(quantity) AS DECIMAL(22,2)) AS total_quantity,
       CAST(sum(net_revenue) AS DECIMAL(36,4)) AS net_revenue,
       CAST(sum(gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM int_lineitem_revenue
GROUP BY order_key
