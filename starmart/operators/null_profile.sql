SELECT 'raw_region' AS table_name, 'r_regionkey' AS column_name, count(*) AS total_rows, count(*) - count(r_regionkey) AS null_rows FROM raw_region
UNION ALL
SELECT 'raw_region' AS table_name, 'r_name' AS column_name, count(*) AS total_rows, count(*) - count(r_name) AS null_rows FROM raw_region
UNION ALL
SELECT 'raw_region' AS table_name, 'r_comment' AS column_name, count(*) AS total_rows, count(*) - count(r_comment) AS null_rows FROM raw_region
UNION ALL
SELECT 'raw_nation' AS table_name, 'n_nationkey' AS column_name, count(*) AS total_rows, count(*) - count(n_nationkey) AS null_rows FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'n_name' AS column_name, count(*) AS total_rows, count(*) - count(n_name) AS null_rows FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'n_regionkey' AS column_name, count(*) AS total_rows, count(*) - count(n_regionkey) AS null_rows FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'n_comment' AS column_name, count(*) AS total_rows, count(*) - count(n_comment) AS null_rows FROM raw_nation
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_custkey' AS column_name, count(*) AS total_rows, count(*) - count(c_custkey) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_name' AS column_name, count(*) AS total_rows, count(*) - count(c_name) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_address' AS column_name, count(*) AS total_rows, count(*) - count(c_address) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_nationkey' AS column_name, count(*) AS total_rows, count(*) - count(c_nationkey) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_phone' AS column_name, count(*) AS total_rows, count(*) - count(c_phone) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_acctbal' AS column_name, count(*) AS total_rows, count(*) - count(c_acctbal) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_mktsegment' AS column_name, count(*) AS total_rows, count(*) - count(c_mktsegment) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_comment' AS column_name, count(*) AS total_rows, count(*) - count(c_comment) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'c_loaded_at' AS column_name, count(*) AS total_rows, count(*) - count(c_loaded_at) AS null_rows FROM raw_customer
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_suppkey' AS column_name, count(*) AS total_rows, count(*) - count(s_suppkey) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_name' AS column_name, count(*) AS total_rows, count(*) - count(s_name) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_address' AS column_name, count(*) AS total_rows, count(*) - count(s_address) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_nationkey' AS column_name, count(*) AS total_rows, count(*) - count(s_nationkey) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_phone' AS column_name, count(*) AS total_rows, count(*) - count(s_phone) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_acctbal' AS column_name, count(*) AS total_rows, count(*) - count(s_acctbal) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 's_comment' AS column_name, count(*) AS total_rows, count(*) - count(s_comment) AS null_rows FROM raw_supplier
UNION ALL
SELECT 'raw_part' AS table_name, 'p_partkey' AS column_name, count(*) AS total_rows, count(*) - count(p_partkey) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_name' AS column_name, count(*) AS total_rows, count(*) - count(p_name) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_mfgr' AS column_name, count(*) AS total_rows, count(*) - count(p_mfgr) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_brand' AS column_name, count(*) AS total_rows, count(*) - count(p_brand) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_type' AS column_name, count(*) AS total_rows, count(*) - count(p_type) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_size' AS column_name, count(*) AS total_rows, count(*) - count(p_size) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_container' AS column_name, count(*) AS total_rows, count(*) - count(p_container) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_retailprice' AS column_name, count(*) AS total_rows, count(*) - count(p_retailprice) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'p_comment' AS column_name, count(*) AS total_rows, count(*) - count(p_comment) AS null_rows FROM raw_part
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'ps_partkey' AS column_name, count(*) AS total_rows, count(*) - count(ps_partkey) AS null_rows FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'ps_suppkey' AS column_name, count(*) AS total_rows, count(*) - count(ps_suppkey) AS null_rows FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'ps_availqty' AS column_name, count(*) AS total_rows, count(*) - count(ps_availqty) AS null_rows FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'ps_supplycost' AS column_name, count(*) AS total_rows, count(*) - count(ps_supplycost) AS null_rows FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'ps_comment' AS column_name, count(*) AS total_rows, count(*) - count(ps_comment) AS null_rows FROM raw_partsupp
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_orderkey' AS column_name, count(*) AS total_rows, count(*) - count(o_orderkey) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_custkey' AS column_name, count(*) AS total_rows, count(*) - count(o_custkey) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_orderstatus' AS column_name, count(*) AS total_rows, count(*) - count(o_orderstatus) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_totalprice' AS column_name, count(*) AS total_rows, count(*) - count(o_totalprice) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_orderdate' AS column_name, count(*) AS total_rows, count(*) - count(o_orderdate) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_orderpriority' AS column_name, count(*) AS total_rows, count(*) - count(o_orderpriority) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_clerk' AS column_name, count(*) AS total_rows, count(*) - count(o_clerk) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_shippriority' AS column_name, count(*) AS total_rows, count(*) - count(o_shippriority) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_comment' AS column_name, count(*) AS total_rows, count(*) - count(o_comment) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'o_loaded_at' AS column_name, count(*) AS total_rows, count(*) - count(o_loaded_at) AS null_rows FROM raw_orders
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_orderkey' AS column_name, count(*) AS total_rows, count(*) - count(l_orderkey) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_partkey' AS column_name, count(*) AS total_rows, count(*) - count(l_partkey) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_suppkey' AS column_name, count(*) AS total_rows, count(*) - count(l_suppkey) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_linenumber' AS column_name, count(*) AS total_rows, count(*) - count(l_linenumber) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_quantity' AS column_name, count(*) AS total_rows, count(*) - count(l_quantity) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_extendedprice' AS column_name, count(*) AS total_rows, count(*) - count(l_extendedprice) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_discount' AS column_name, count(*) AS total_rows, count(*) - count(l_discount) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_tax' AS column_name, count(*) AS total_rows, count(*) - count(l_tax) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_returnflag' AS column_name, count(*) AS total_rows, count(*) - count(l_returnflag) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_linestatus' AS column_name, count(*) AS total_rows, count(*) - count(l_linestatus) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_shipdate' AS column_name, count(*) AS total_rows, count(*) - count(l_shipdate) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_commitdate' AS column_name, count(*) AS total_rows, count(*) - count(l_commitdate) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_receiptdate' AS column_name, count(*) AS total_rows, count(*) - count(l_receiptdate) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_shipinstruct' AS column_name, count(*) AS total_rows, count(*) - count(l_shipinstruct) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_shipmode' AS column_name, count(*) AS total_rows, count(*) - count(l_shipmode) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_comment' AS column_name, count(*) AS total_rows, count(*) - count(l_comment) AS null_rows FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'l_loaded_at' AS column_name, count(*) AS total_rows, count(*) - count(l_loaded_at) AS null_rows FROM raw_lineitem
