"""Publishing marts into namespaces (catalog databases), atomically per table.

A published table ``ns.name`` is a view over one of three slot tables, ``ns.name__a`` to
``ns.name__c``, used in turn. A publish writes the slot after the one that the view points at,
in full, and only then repoints the view with ``CREATE OR REPLACE VIEW`` (one catalog
operation). Readers therefore see either the whole old or the whole new rows, a failed write
leaves the old ones published, and a rerun replaces rather than appends. A DataFrame read from
a published table stays valid over the next two publishes. Storage stays bounded at three
copies. Properties such as an incremental high-water mark are set by the same statement
that repoints the view, so data and mark change together.

If a slot's location exists but the catalog does not know the table (a catalog that does
not outlive the session), a slot named after the run is used instead; nothing is deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SLOTS = ("a", "b", "c")
_IDENT = re.compile(r"^[A-Za-z0-9_]+$")


def _quote(identifier: str) -> str:
    if not _IDENT.match(identifier):
        raise ValueError(f"invalid identifier {identifier!r}")
    return f"`{identifier}`"


class Namespace:
    """One environment's tables: a catalog database written only through ``publish``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._run = uuid.uuid4().hex[:12]

    def qualified(self, table: str) -> str:
        return f"{_quote(self.name)}.{_quote(table)}"

    def ensure(self) -> Namespace:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.name)}")
        return self

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.name)

    def has(self, table: str) -> bool:
        return self.exists() and self.spark.catalog.tableExists(f"{self.name}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _view_info(self, table: str) -> dict[str, str]:
        if not self.has(table):
            return {}
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        return {r[0]: r[1] for r in rows if r[0]}

    def live_slot(self, table: str) -> str | None:
        """The slot table the published view reads, or None if ``table`` is unpublished."""
        text = self._view_info(table).get("View Text", "")
        found = re.search(rf"`?{re.escape(table)}__(\w+)`?\s*$", text.strip())
        return f"{table}__{found.group(1)}" if found else None

    def property(self, table: str, key: str) -> str | None:
        """A property set on the published view, e.g. an incremental mark."""
        if not self.has(table):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r[0]: r[1] for r in rows}.get(key)

    def write_table(
        self,
        df: DataFrame,
        slot: str,
        partition_by: tuple[str, ...] = (),
        bucket_by: tuple[int, str] | None = None,
    ) -> str:
        """Write ``df`` in full to the table ``slot``; return the name of the table written.

        That is another one if the folder of ``slot`` is taken by files the catalog doesn't know,
        as a first write that was stopped leaves them.
        """
        if bucket_by:  # only for keys without skew: a bucket is one task's work
            # One task per bucket, so each bucket is one file: without this every task
            # would write a file for every bucket its rows fall into.
            df = df.repartition(bucket_by[0], bucket_by[1])
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        if bucket_by:
            writer = writer.bucketBy(bucket_by[0], bucket_by[1])
        try:
            writer.saveAsTable(self.qualified(slot))
            return slot
        except (AnalysisException, PySparkException) as err:
            if "LOCATION_ALREADY_EXISTS" not in str(err):
                raise
        fresh = f"{slot.rsplit('__', 1)[0]}__{uuid.uuid4().hex[:12]}"
        writer.saveAsTable(self.qualified(fresh))
        return fresh

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        bucket_by: tuple[int, str] | None = None,
    ) -> str:
        """Write ``df`` in full to the slot after the one that the view of ``table`` reads; return it.

        ``bucket_by`` = (buckets, column) hash-buckets the stored rows, so later joins and
        aggregations on that column read co-partitioned files without a shuffle.
        """
        self.ensure()
        live = self.live_slot(table)
        used = live.removeprefix(f"{table}__") if live else None
        slot = f"{table}__{_SLOTS[(_SLOTS.index(used) + 1) % len(_SLOTS)] if used in _SLOTS else _SLOTS[0]}"
        return self.write_table(df, slot, partition_by, bucket_by)

    def overwrite_partitions(self, table: str, df: DataFrame, partitions: str) -> None:
        """Replace single partitions of a table: the one ``name = value``, or those that ``df`` has rows for.

        For the latter, ``partitions`` names the last columns of ``df``, which hold the values.
        """
        view = f"__rows_{self._run}"
        df.createOrReplaceTempView(view)
        hint = "" if "=" in partitions else f"/*+ REBALANCE({partitions}) */"
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION ({partitions}) SELECT {hint} * FROM {view}")
        self.spark.catalog.dropTempView(view)

    def point(
        self,
        table: str,
        slot: str,
        properties: Mapping[str, str] | None = None,
        columns: Sequence[str] = ("*",),
        where: str = "true",
    ) -> None:
        """Publish ``slot``, or just some columns and rows of it, under the name ``table``, with optional view properties."""
        props = ""
        if properties:
            pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            props = f" TBLPROPERTIES ({pairs})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(table)}{props} AS "
            f"SELECT {', '.join(columns)} FROM (SELECT * FROM {self.qualified(slot)} WHERE {where}) AS {_quote(slot)}"
        )

    def publish(
        self,
        table: str,
        df: DataFrame,
        properties: Mapping[str, str] | None = None,
        partition_by: tuple[str, ...] = (),
        bucket_by: tuple[int, str] | None = None,
    ) -> DataFrame:
        """Replace the published rows of ``table`` with ``df``; return the stored table.

        The stored table is read through its slot, so bucketing stays visible to the planner.
        """
        slot = self.stage(table, df, partition_by, bucket_by)
        self.point(table, slot, properties)
        return self.spark.table(self.qualified(slot))


def row_counts(ns: Namespace, tables: tuple[str, ...], label: str = "mart") -> DataFrame:
    """One row per stored table: its name and number of rows."""
    frames = [ns.table(t).agg(F.lit(t).alias(label), F.count(F.lit(1)).alias("row_count")) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
