"""Staging models: each raw source under business column names, one row out per row in.

Nothing is filtered, cast, trimmed, re-cased or deduplicated; load-time columns are not
carried. Each model is a plain projection, so it fuses into the scan's code-generated
stage and Catalyst prunes the columns a consumer does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Raw column -> staged column, in output order, per staging model.
STAGED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "stg_customers": (
        ("c_custkey", "customer_key"),
        ("c_name", "customer_name"),
        ("c_address", "customer_address"),
        ("c_nationkey", "nation_key"),
        ("c_phone", "customer_phone"),
        ("c_acctbal", "account_balance"),
        ("c_mktsegment", "market_segment"),
        ("c_comment", "customer_comment"),
    ),
    "stg_orders": (
        ("o_orderkey", "order_key"),
        ("o_custkey", "customer_key"),
        ("o_orderstatus", "order_status"),
        ("o_totalprice", "total_price"),
        ("o_orderdate", "order_date"),
        ("o_orderpriority", "order_priority"),
        ("o_clerk", "clerk_name"),
        ("o_shippriority", "ship_priority"),
        ("o_comment", "order_comment"),
    ),
    "stg_lineitems": (
        ("l_orderkey", "order_key"),
        ("l_partkey", "part_key"),
        ("l_suppkey", "supplier_key"),
        ("l_linenumber", "line_number"),
        ("l_quantity", "quantity"),
        ("l_extendedprice", "extended_price"),
        ("l_discount", "discount_pct"),
        ("l_tax", "tax_pct"),
        ("l_returnflag", "return_flag"),
        ("l_linestatus", "line_status"),
        ("l_shipdate", "ship_date"),
        ("l_commitdate", "commit_date"),
        ("l_receiptdate", "receipt_date"),
        ("l_shipinstruct", "ship_instruction"),
        ("l_shipmode", "ship_mode"),
        ("l_comment", "line_comment"),
    ),
    "stg_nations": (
        ("n_nationkey", "nation_key"),
        ("n_name", "nation_name"),
        ("n_regionkey", "region_key"),
        ("n_comment", "nation_comment"),
    ),
    "stg_regions": (
        ("r_regionkey", "region_key"),
        ("r_name", "region_name"),
        ("r_comment", "region_comment"),
    ),
    "stg_suppliers": (
        ("s_suppkey", "supplier_key"),
        ("s_name", "supplier_name"),
        ("s_address", "supplier_address"),
        ("s_nationkey", "nation_key"),
        ("s_phone", "supplier_phone"),
        ("s_acctbal", "account_balance"),
        ("s_comment", "supplier_comment"),
    ),
    "stg_parts": (
        ("p_partkey", "part_key"),
        ("p_name", "part_name"),
        ("p_mfgr", "manufacturer"),
        ("p_brand", "brand"),
        ("p_type", "part_type"),
        ("p_size", "part_size"),
        ("p_container", "container"),
        ("p_retailprice", "retail_price"),
        ("p_comment", "part_comment"),
    ),
    "stg_partsupps": (
        ("ps_partkey", "part_key"),
        ("ps_suppkey", "supplier_key"),
        ("ps_availqty", "available_quantity"),
        ("ps_supplycost", "supply_cost"),
        ("ps_comment", "partsupp_comment"),
    ),
}

# The raw source each staging model reads.
STAGING_SOURCE: dict[str, str] = {
    "stg_customers": "raw_customer",
    "stg_orders": "raw_orders",
    "stg_lineitems": "raw_lineitem",
    "stg_nations": "raw_nation",
    "stg_regions": "raw_region",
    "stg_suppliers": "raw_supplier",
    "stg_parts": "raw_part",
    "stg_partsupps": "raw_partsupp",
}


def stage(raw: DataFrame, model: str, keep: dict[str, str] | None = None) -> DataFrame:
    """Project ``raw`` onto the staged columns of ``model``.

    ``keep`` maps further raw columns to output names, e.g. a load time that incremental
    jobs carry along.
    """
    pairs = [*STAGED_COLUMNS[model], *(keep or {}).items()]
    return raw.selectExpr(*[f"`{src}` AS `{dst}`" for src, dst in pairs])


def stg_customers(raw_customer: DataFrame) -> DataFrame:
    return stage(raw_customer, "stg_customers")


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return stage(raw_orders, "stg_orders")


def stg_lineitems(raw_lineitem: DataFrame) -> DataFrame:
    return stage(raw_lineitem, "stg_lineitems")


def stg_nations(raw_nation: DataFrame) -> DataFrame:
    return stage(raw_nation, "stg_nations")


def stg_regions(raw_region: DataFrame) -> DataFrame:
    return stage(raw_region, "stg_regions")


def stg_suppliers(raw_supplier: DataFrame) -> DataFrame:
    return stage(raw_supplier, "stg_suppliers")


def stg_parts(raw_part: DataFrame) -> DataFrame:
    return stage(raw_part, "stg_parts")


def stg_partsupps(raw_partsupp: DataFrame) -> DataFrame:
    return stage(raw_partsupp, "stg_partsupps")
