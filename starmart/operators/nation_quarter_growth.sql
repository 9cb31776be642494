SELECT cur.nation_name, cur.region_name, cur.order_quarter, cur.net_revenue,
       prev.net_revenue AS prev_net_revenue,
       CASE WHEN prev.net_revenue IS NULL OR prev.net_revenue = 0 OR cur.net_revenue IS NULL THEN NULL
            ELSE CAST(cur.net_revenue AS DOUBLE) / CAST(prev.net_revenue AS DOUBLE) - 1
       END AS growth
FROM sales_report cur
LEFT JOIN sales_report prev
  ON cur.nation_name IS NOT DISTINCT FROM prev.nation_name
 AND cur.region_name IS NOT DISTINCT FROM prev.region_name
 AND prev.order_quarter = CAST(cur.order_quarter - INTERVAL 3 MONTH AS DATE)
WHERE cur.order_quarter IS NOT NULL
