SELECT o.order_key, CAST(o.net_revenue AS DECIMAL(36,4)) AS stored_net_revenue,
       CAST(t.line_net AS DECIMAL(36,4)) AS line_net_revenue
FROM fct_orders o
LEFT JOIN (SELECT order_key, sum(net_revenue) AS line_net FROM line_fact GROUP BY order_key) t
  ON o.order_key = t.order_key
WHERE o.order_key IS NOT NULL AND o.net_revenue IS DISTINCT FROM t.line_net
UNION ALL
SELECT t.order_key, CAST(NULL AS DECIMAL(36,4)), CAST(t.line_net AS DECIMAL(36,4))
FROM (SELECT order_key, sum(net_revenue) AS line_net FROM line_fact GROUP BY order_key) t
WHERE t.order_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM fct_orders o WHERE o.order_key = t.order_key)
