SELECT
    (SELECT CAST(sum(net_revenue) AS DECIMAL(38,4)) FROM int_lineitem_revenue) AS line_net,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(38,4)) FROM line_fact) AS fact_line_net,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(38,4)) FROM fct_orders) AS order_net,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(38,4)) FROM sales_report) AS report_net,
    (SELECT CAST(sum(net_revenue) AS DECIMAL(38,4)) FROM int_lineitem_revenue l
     WHERE l.order_key IS NULL OR NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_key = l.order_key))
        AS orphan_line_net
