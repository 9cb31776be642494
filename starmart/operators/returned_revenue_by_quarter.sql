SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS order_quarter,
       count(*) AS line_count,
       count(*) FILTER (WHERE return_flag = 'R') AS returned_lines,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(net_revenue) FILTER (WHERE return_flag = 'R') AS DECIMAL(38,4)) AS returned_net_revenue
FROM line_fact
GROUP BY CAST(date_trunc('quarter', order_date) AS DATE)
