SELECT mart, CAST(0 AS BIGINT) AS only_in_a, CAST(0 AS BIGINT) AS only_in_b
FROM (VALUES ('dim_nations'), ('dim_customers'), ('dim_suppliers'), ('dim_parts'), ('fct_order_line_items'),
             ('fct_orders'), ('mart_sales_by_nation_quarter'), ('mart_part_supply_by_nation')) m(mart)
