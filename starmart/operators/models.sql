-- The 19 models as common table expressions over the eight raw tables, in standard SQL.
-- Used as an independent statement of what each model returns: query files append one
-- SELECT over these names. Decimal results are cast to the types the models promise.
stg_customers AS (
    SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
           c_nationkey AS nation_key, c_phone AS customer_phone, c_acctbal AS account_balance,
           c_mktsegment AS market_segment, c_comment AS customer_comment
    FROM raw_customer
),
stg_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status,
           o_totalprice AS total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk_name, o_shippriority AS ship_priority, o_comment AS order_comment
    FROM raw_orders
),
stg_lineitems AS (
    SELECT l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
           l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price,
           l_discount AS discount_pct, l_tax AS tax_pct, l_returnflag AS return_flag,
           l_linestatus AS line_status, l_shipdate AS ship_date, l_commitdate AS commit_date,
           l_receiptdate AS receipt_date, l_shipinstruct AS ship_instruction, l_shipmode AS ship_mode,
           l_comment AS line_comment
    FROM raw_lineitem
),
stg_nations AS (
    SELECT n_nationkey AS nation_key, n_name AS nation_name, n_regionkey AS region_key, n_comment AS nation_comment
    FROM raw_nation
),
stg_regions AS (
    SELECT r_regionkey AS region_key, r_name AS region_name, r_comment AS region_comment
    FROM raw_region
),
stg_suppliers AS (
    SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS supplier_address,
           s_nationkey AS nation_key, s_phone AS supplier_phone, s_acctbal AS account_balance,
           s_comment AS supplier_comment
    FROM raw_supplier
),
stg_parts AS (
    SELECT p_partkey AS part_key, p_name AS part_name, p_mfgr AS manufacturer, p_brand AS brand,
           p_type AS part_type, p_size AS part_size, p_container AS container,
           p_retailprice AS retail_price, p_comment AS part_comment
    FROM raw_part
),
stg_partsupps AS (
    SELECT ps_partkey AS part_key, ps_suppkey AS supplier_key, ps_availqty AS available_quantity,
           ps_supplycost AS supply_cost, ps_comment AS partsupp_comment
    FROM raw_partsupp
),
int_lineitem_revenue AS (
    SELECT order_key, line_number, part_key, supplier_key, quantity, extended_price, discount_pct,
           tax_pct, return_flag, line_status, ship_date,
           CAST(extended_price * (1 - discount_pct) AS DECIMAL(26,4)) AS net_revenue,
           CAST(extended_price * (1 - discount_pct) * (1 + tax_pct) AS DECIMAL(38,6)) AS gross_revenue
    FROM stg_lineitems
),
line_fact AS (
    SELECT l.order_key, l.line_number, o.customer_key, l.part_key, l.supplier_key, o.order_date,
           o.order_status, o.order_priority, l.quantity, l.extended_price, l.discount_pct, l.tax_pct,
           l.return_flag, l.line_status, l.ship_date, l.net_revenue, l.gross_revenue
    FROM int_lineitem_revenue l
    LEFT JOIN stg_orders o ON l.order_key = o.order_key
),
dim_nations AS (
    SELECT n.nation_key, n.nation_name, r.region_key, r.region_name
    FROM stg_nations n
    LEFT JOIN stg_regions r ON n.region_key = r.region_key
),
dim_customers AS (
    SELECT c.customer_key, c.customer_name, c.customer_address, c.customer_phone, c.account_balance,
           c.market_segment, d.nation_name, d.region_name
    FROM stg_customers c
    LEFT JOIN dim_nations d ON c.nation_key = d.nation_key
),
dim_suppliers AS (
    SELECT s.supplier_key, s.supplier_name, s.supplier_address, s.supplier_phone, s.account_balance,
           d.nation_name, d.region_name
    FROM stg_suppliers s
    LEFT JOIN dim_nations d ON s.nation_key = d.nation_key
),
dim_parts AS (
    SELECT part_key, part_name, manufacturer, brand, part_type, part_size, container, retail_price
    FROM stg_parts
),
order_line_totals AS (
    SELECT order_key, count(*) AS line_item_count,
           CAST(sum(quantity) AS DECIMAL(22,2)) AS total_quantity,
           CAST(sum(net_revenue) AS DECIMAL(36,4)) AS net_revenue,
           CAST(sum(gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
    FROM line_fact
    GROUP BY order_key
),
fct_orders AS (
    SELECT o.order_key, o.customer_key, o.order_date, o.order_status, o.order_priority, o.clerk_name,
           o.total_price, t.line_item_count, t.total_quantity, t.net_revenue, t.gross_revenue
    FROM stg_orders o
    LEFT JOIN order_line_totals t ON o.order_key = t.order_key
),
orders_paired AS (
    SELECT f.order_key, f.customer_key, f.order_date,
           CAST(date_trunc('quarter', f.order_date) AS DATE) AS order_quarter,
           f.net_revenue, f.gross_revenue, c.nation_name, c.region_name, c.market_segment
    FROM fct_orders f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
),
sales_report AS (
    SELECT nation_name, region_name, order_quarter,
           count(DISTINCT order_key) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
           CAST(sum(gross_revenue) AS DECIMAL(38,6)) AS gross_revenue
    FROM orders_paired
    GROUP BY nation_name, region_name, order_quarter
),
mart_sales_by_nation_quarter AS (
    SELECT nation_name, region_name, order_quarter, order_count, customer_count, net_revenue, gross_revenue,
           CASE WHEN order_count = 0 OR net_revenue IS NULL THEN NULL
                ELSE CAST(sign(net_revenue) * ((abs(CAST(net_revenue * 10000 AS HUGEINT)) * 200 + order_count)
                          // (2 * order_count)) AS DECIMAL(38,0)) * 0.000001
           END AS avg_order_value
    FROM sales_report
),
int_partsupp_enriched AS (
    SELECT ps.part_key, ps.supplier_key, ps.available_quantity, ps.supply_cost, p.part_name, p.brand,
           p.part_type, s.supplier_name, n.nation_name, r.region_name
    FROM stg_partsupps ps
    LEFT JOIN stg_parts p ON ps.part_key = p.part_key
    LEFT JOIN stg_suppliers s ON ps.supplier_key = s.supplier_key
    LEFT JOIN stg_nations n ON s.nation_key = n.nation_key
    LEFT JOIN stg_regions r ON n.region_key = r.region_key
),
supply_groups_by_nation AS (
    SELECT part_key, part_name, brand, part_type, nation_name, region_name,
           count(DISTINCT supplier_key) AS supplier_count,
           CAST(sum(available_quantity) AS BIGINT) AS total_available_quantity,
           min(supply_cost) AS min_supply_cost,
           sum(supply_cost) AS cost_sum, count(supply_cost) AS cost_n,
           max(supply_cost) AS max_supply_cost
    FROM int_partsupp_enriched
    GROUP BY part_key, part_name, brand, part_type, nation_name, region_name
),
mart_part_supply_by_nation AS (
    SELECT part_key, part_name, brand, part_type, nation_name, region_name, supplier_count,
           total_available_quantity, min_supply_cost,
           CASE WHEN cost_n = 0 THEN NULL
                ELSE CAST(sign(cost_sum) * ((abs(CAST(cost_sum * 100 AS HUGEINT)) * 20000 + cost_n)
                          // (2 * cost_n)) AS DECIMAL(38,0)) * 0.000001
           END AS avg_supply_cost,
           max_supply_cost
    FROM supply_groups_by_nation
)
