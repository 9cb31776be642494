"""Source scans validate and cast stored schemas; staging renames every column correctly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from starmart.operators.staging import STAGED_COLUMNS, STAGING_SOURCE, stage
from starmart.sources.raw import RawSources, SourceSchemaError
from starmart.sources.schemas import RAW_SCHEMAS
from tests.fixtures import write_table


def _write_arrow(columns: dict[str, pa.Array], name: str) -> str:
    folder = tempfile.mkdtemp(prefix="starmart-src-")
    pq.write_table(pa.table(columns), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_missing_descriptive_columns_read_as_null(spark):
    folder = _write_arrow(
        {
            "r_regionkey": pa.array([1, 2], pa.int32()),
            "r_name": pa.array(["EAST", "WEST"]),
        },
        "raw_region",
    )
    df = RawSources(spark, folder).table("raw_region")
    assert df.schema == RAW_SCHEMAS["raw_region"]
    assert [r["r_comment"] for r in df.collect()] == [None, None]


def test_compatible_types_are_cast(spark):
    folder = _write_arrow(
        {
            "l_orderkey": pa.array([1], pa.int32()),
            "l_partkey": pa.array([2], pa.int64()),
            "l_suppkey": pa.array([3], pa.int64()),
            "l_linenumber": pa.array([1], pa.int64()),
            "l_quantity": pa.array([17.0]),
            "l_extendedprice": pa.array([1234.56]),
            "l_discount": pa.array([0.05]),
            "l_tax": pa.array([0.08]),
            "l_returnflag": pa.array(["N"]),
            "l_linestatus": pa.array(["O"]),
            "l_shipdate": pa.array([dt.datetime(1996, 3, 13)], pa.timestamp("us")),
            "l_loaded_at": pa.array([dt.datetime(1996, 3, 20)], pa.timestamp("us", tz="UTC")),
        },
        "raw_lineitem",
    )
    row = RawSources(spark, folder).table("raw_lineitem").collect()[0]
    assert row["l_extendedprice"] == Decimal("1234.56") and row["l_discount"] == Decimal("0.05")
    assert row["l_shipdate"] == dt.date(1996, 3, 13)
    assert row["l_commitdate"] is None and row["l_shipmode"] is None


def test_missing_key_or_measure_is_an_error(spark):
    folder = _write_arrow({"l_partkey": pa.array([2], pa.int64())}, "raw_lineitem")
    with pytest.raises(SourceSchemaError, match="l_orderkey") as err:
        RawSources(spark, folder).table("raw_lineitem")
    assert "l_loaded_at" in str(err.value) and "l_shipmode" not in str(err.value)


def test_incompatible_type_is_an_error(spark):
    folder = _write_arrow(
        {"r_regionkey": pa.array(["one"]), "r_name": pa.array(["EAST"]), "r_comment": pa.array(["c"])},
        "raw_region",
    )
    with pytest.raises(SourceSchemaError, match="r_regionkey"):
        RawSources(spark, folder).table("raw_region")


def test_every_row_is_kept(spark, odd):
    stored = pq.read_table(os.path.join(odd, "raw_lineitem.parquet")).num_rows
    assert RawSources(spark, odd).table("raw_lineitem").count() == stored


def _distinct_value(dtype, i: int):
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return 1000 + i
    if isinstance(dtype, T.DecimalType):
        return f"{i}.{i % 100:02d}"
    if isinstance(dtype, T.DateType):
        return (dt.date(2000, 1, 1) + dt.timedelta(days=i)).isoformat()
    if isinstance(dtype, T.TimestampType):
        return (dt.datetime(2000, 1, 1) + dt.timedelta(hours=i)).isoformat()
    return f"value-{i}"


@pytest.mark.parametrize("model", sorted(STAGED_COLUMNS))
def test_staging_renames_each_column_to_its_own_value(spark, model):
    source = STAGING_SOURCE[model]
    fields = RAW_SCHEMAS[source].fields
    row = {f.name: _distinct_value(f.dataType, i) for i, f in enumerate(fields)}
    folder = tempfile.mkdtemp(prefix="starmart-wide-")
    write_table(folder, source, [row])
    raw = RawSources(spark, folder).table(source).collect()[0]
    staged = stage(RawSources(spark, folder).table(source), model).collect()[0]
    assert [c for _, c in STAGED_COLUMNS[model]] == list(staged.asDict())
    for raw_col, staged_col in STAGED_COLUMNS[model]:
        assert staged[staged_col] == raw[raw_col], (model, staged_col)
