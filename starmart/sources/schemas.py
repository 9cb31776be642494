"""Declared schemas of the eight raw source tables of the sales extract.

Money, rates and quantities are ``decimal(12,2)``, calendar dates are ``date`` and load
times are ``timestamp`` instants. Every column is nullable: the extract is not cleaned.

``OPTIONAL`` lists the descriptive columns a source may lack; they read as typed NULLs so
every downstream schema stays whole. Any other missing column (a key, a measure, a load
time the incremental jobs rely on) is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_region": _schema(
        ("r_regionkey", T.IntegerType()),
        ("r_name", T.StringType()),
        ("r_comment", T.StringType()),
    ),
    "raw_nation": _schema(
        ("n_nationkey", T.IntegerType()),
        ("n_name", T.StringType()),
        ("n_regionkey", T.IntegerType()),
        ("n_comment", T.StringType()),
    ),
    "raw_customer": _schema(
        ("c_custkey", T.LongType()),
        ("c_name", T.StringType()),
        ("c_address", T.StringType()),
        ("c_nationkey", T.IntegerType()),
        ("c_phone", T.StringType()),
        ("c_acctbal", MONEY),
        ("c_mktsegment", T.StringType()),
        ("c_comment", T.StringType()),
        ("c_loaded_at", T.TimestampType()),
    ),
    "raw_supplier": _schema(
        ("s_suppkey", T.LongType()),
        ("s_name", T.StringType()),
        ("s_address", T.StringType()),
        ("s_nationkey", T.IntegerType()),
        ("s_phone", T.StringType()),
        ("s_acctbal", MONEY),
        ("s_comment", T.StringType()),
    ),
    "raw_part": _schema(
        ("p_partkey", T.LongType()),
        ("p_name", T.StringType()),
        ("p_mfgr", T.StringType()),
        ("p_brand", T.StringType()),
        ("p_type", T.StringType()),
        ("p_size", T.IntegerType()),
        ("p_container", T.StringType()),
        ("p_retailprice", MONEY),
        ("p_comment", T.StringType()),
    ),
    "raw_partsupp": _schema(
        ("ps_partkey", T.LongType()),
        ("ps_suppkey", T.LongType()),
        ("ps_availqty", T.LongType()),
        ("ps_supplycost", MONEY),
        ("ps_comment", T.StringType()),
    ),
    "raw_orders": _schema(
        ("o_orderkey", T.LongType()),
        ("o_custkey", T.LongType()),
        ("o_orderstatus", T.StringType()),
        ("o_totalprice", MONEY),
        ("o_orderdate", T.DateType()),
        ("o_orderpriority", T.StringType()),
        ("o_clerk", T.StringType()),
        ("o_shippriority", T.IntegerType()),
        ("o_comment", T.StringType()),
        ("o_loaded_at", T.TimestampType()),
    ),
    "raw_lineitem": _schema(
        ("l_orderkey", T.LongType()),
        ("l_partkey", T.LongType()),
        ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()),
        ("l_quantity", MONEY),
        ("l_extendedprice", MONEY),
        ("l_discount", MONEY),
        ("l_tax", MONEY),
        ("l_returnflag", T.StringType()),
        ("l_linestatus", T.StringType()),
        ("l_shipdate", T.DateType()),
        ("l_commitdate", T.DateType()),
        ("l_receiptdate", T.DateType()),
        ("l_shipinstruct", T.StringType()),
        ("l_shipmode", T.StringType()),
        ("l_comment", T.StringType()),
        ("l_loaded_at", T.TimestampType()),
    ),
}

# Descriptive columns that may be absent from storage; they read as all NULL.
OPTIONAL: dict[str, frozenset[str]] = {
    "raw_region": frozenset({"r_comment"}),
    "raw_nation": frozenset({"n_comment"}),
    "raw_customer": frozenset({"c_address", "c_phone", "c_comment"}),
    "raw_supplier": frozenset({"s_address", "s_phone", "s_comment"}),
    "raw_part": frozenset({"p_mfgr", "p_container", "p_comment"}),
    "raw_partsupp": frozenset({"ps_comment"}),
    "raw_orders": frozenset({"o_clerk", "o_shippriority", "o_comment"}),
    "raw_lineitem": frozenset({"l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment"}),
}

# When a row was loaded, for the sources that say so.
LOAD_TIMES: dict[str, str] = {"raw_customer": "c_loaded_at", "raw_orders": "o_loaded_at", "raw_lineitem": "l_loaded_at"}

SOURCE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)
