"""Scan of the raw sources: one Parquet table per source, read with its declared types.

The stored schema is checked against the declared one before any row is read (only file
footers are touched). Columns stored under another but compatible type are cast once, in
the scan's projection, so Catalyst still prunes columns and pushes filters into the
Parquet reader. Nothing is filtered, trimmed or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import LOAD_TIMES, OPTIONAL, RAW_SCHEMAS


class SourceSchemaError(ValueError):
    """The stored schema of a source cannot be read as its declared schema."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _family(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, _TEMPORAL):
        return "temporal"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    return dtype.typeName()


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def validate_schema(name: str, stored: T.StructType) -> list[str]:
    """Return the projection (SQL expressions) that reads ``stored`` as the declared schema.

    Raises ``SourceSchemaError`` listing every required column that is missing and every
    column whose stored type cannot be cast to its declared type.
    """
    if name not in RAW_SCHEMAS:
        raise SourceSchemaError(f"unknown source {name!r}")
    declared = RAW_SCHEMAS[name]
    stored_types = {f.name.lower(): f for f in stored.fields}
    problems: list[str] = []
    projection: list[str] = []
    for field in declared.fields:
        found = stored_types.get(field.name.lower())
        declared_type = field.dataType.simpleString()
        if found is None:
            if field.name in OPTIONAL[name]:
                projection.append(f"CAST(NULL AS {declared_type}) AS {_quoted(field.name)}")
            else:
                problems.append(f"missing column {field.name}")
            continue
        if found.dataType == field.dataType:
            projection.append(f"{_quoted(found.name)} AS {_quoted(field.name)}")
        elif _family(found.dataType) == _family(field.dataType):
            projection.append(f"CAST({_quoted(found.name)} AS {declared_type}) AS {_quoted(field.name)}")
        else:
            problems.append(
                f"column {field.name} is stored as {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"source {name}: " + "; ".join(problems))
    return projection


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored as Parquet at ``path`` with its declared types."""
    stored = spark.read.parquet(path)
    return stored.selectExpr(*validate_schema(name, stored.schema))


class RawSources:
    """The raw extract: each source is ``<base>/<name>.parquet`` (a file or a folder).

    Tables are read lazily and each read returns a fresh, validated DataFrame.
    """

    def __init__(self, spark: SparkSession, base: str, layout: str = "{name}.parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.layout = layout

    def path(self, name: str) -> str:
        return f"{self.base}/{self.layout.format(name=name)}"

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.path(name), name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


class LoadedSources(RawSources):
    """The raw extract without rows loaded after ``until``, in microseconds since 1970 UTC.

    Rows without a load time count as loaded first; tables that have none are read in full.
    """

    def __init__(self, spark: SparkSession, base: str, until: int):
        super().__init__(spark, base)
        self.until = until

    def table(self, name: str) -> DataFrame:
        rows, loaded_at = super().table(name), LOAD_TIMES.get(name)
        if loaded_at is None:
            return rows
        return rows.where(F.col(loaded_at).isNull() | (F.col(loaded_at) <= F.timestamp_micros(F.lit(self.until))))


def source_scan(spark: SparkSession, source_dir: str, name: str = "raw_lineitem") -> DataFrame:
    """Every stored row of one raw source under its declared column names and types."""
    return RawSources(spark, source_dir).table(name)
