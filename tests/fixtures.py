"""Small raw tables built by the tests, written as Parquet files with the declared schemas.

Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from starmart.sources.schemas import RAW_SCHEMAS


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    if isinstance(dtype, T.DateType):
        return pa.date32()
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    return pa.string()


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in RAW_SCHEMAS[name].fields])


def _coerce(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, T.TimestampType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    return value


def write_table(folder: str, name: str, rows: list[dict], file_name: str | None = None) -> str:
    """Write ``rows`` (dicts; absent columns are NULL) as ``<folder>/<name>.parquet``."""
    fields = RAW_SCHEMAS[name].fields
    full = [{f.name: _coerce(r.get(f.name), f.dataType) for f in fields} for r in rows]
    table = pa.Table.from_pylist(full, schema=arrow_schema(name))
    path = os.path.join(folder, file_name or f"{name}.parquet")
    pq.write_table(table, path)
    return path


def write_tables(tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write every raw table (missing ones empty) into a new folder; return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="starmart-fixture-")
    for name in RAW_SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return folder


LOAD = "2024-01-01T00:00:00"


def edge_tables() -> dict[str, list[dict]]:
    """Hand-sized sales data covering unknown keys, orders without lines and NULL tax."""
    region = [
        {"r_regionkey": 1, "r_name": "EAST", "r_comment": "c"},
        {"r_regionkey": 2, "r_name": "WEST", "r_comment": "c"},
    ]
    nation = [
        {"n_nationkey": 10, "n_name": "ALPHA", "n_regionkey": 1, "n_comment": "c"},
        {"n_nationkey": 20, "n_name": "BETA", "n_regionkey": 2, "n_comment": "c"},
        {"n_nationkey": 30, "n_name": "GAMMA", "n_regionkey": 9, "n_comment": "c"},
    ]
    customer = [
        {"c_custkey": k, "c_name": f"C{k}", "c_nationkey": n, "c_mktsegment": "BUILDING", "c_loaded_at": LOAD}
        for k, n in ((1, 10), (2, 10), (3, 30), (4, 99), (5, 20))
    ]
    supplier = [{"s_suppkey": k, "s_name": f"S{k}", "s_nationkey": n} for k, n in ((1, 10), (2, 10), (3, 99))]
    part = [
        {"p_partkey": 1, "p_name": "P1", "p_brand": "B1", "p_type": "T1"},
        {"p_partkey": 2, "p_name": "P2", "p_brand": "B2", "p_type": "T2"},
    ]
    orders = [
        {"o_orderkey": k, "o_custkey": c, "o_orderdate": d, "o_orderstatus": "O", "o_loaded_at": LOAD}
        for k, c, d in (
            (100, 1, "2024-01-01"),
            (101, 1, "2024-03-31"),
            (102, 2, "2024-02-15"),
            (103, 3, "2024-04-01"),
            (104, 4, "2024-04-02"),
            (105, 77, "2024-06-30"),
            (106, 5, "2024-12-31"),
        )
    ]
    lineitem = [
        {
            "l_orderkey": o,
            "l_linenumber": n,
            "l_partkey": 1,
            "l_suppkey": 1,
            "l_quantity": q,
            "l_extendedprice": p,
            "l_discount": d,
            "l_tax": t,
            "l_returnflag": "N",
            "l_shipdate": "2024-05-01",
            "l_loaded_at": LOAD,
        }
        for o, n, q, p, d, t in (
            (100, 1, 2, "100.00", "0.10", "0.05"),
            (100, 2, 1, "50.00", "0.00", "0.00"),
            (101, 1, 3, "10.01", "0.07", "0.08"),
            (103, 1, 1, "200.00", "0.05", None),
            (104, 1, 4, "40.00", "0.00", "0.02"),
            (105, 1, 1, "60.00", "0.50", "0.00"),
            (999, 1, 5, "70.00", "0.00", "0.00"),
        )
    ]
    partsupp = [
        {"ps_partkey": p, "ps_suppkey": s, "ps_availqty": q, "ps_supplycost": c}
        for p, s, q, c in (
            (1, 1, 10, "5.00"),
            (1, 2, 20, "6.01"),
            (1, 3, 5, "9.00"),
            (1, 88, 7, "1.00"),
            (2, 1, None, None),
            (9, 1, 1, "2.00"),
        )
    ]
    return {
        "raw_region": region,
        "raw_nation": nation,
        "raw_customer": customer,
        "raw_supplier": supplier,
        "raw_part": part,
        "raw_partsupp": partsupp,
        "raw_orders": orders,
        "raw_lineitem": lineitem,
    }
