"""Groups of rows linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """A number for a set of edges, to see when it no longer changes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def linked_groups(edges: DataFrame) -> DataFrame:
    """Return ``(id, main)`` for all ids of ``edges (a, b)``; ``main`` is the smallest id that one reaches.

    Two steps alternate: larger neighbours of an id move to its smallest neighbour, then smaller
    ones do. Each keeps all groups together and shortens the paths within them, until every id hangs
    on the smallest. Rounds grow with the logarithm of a group's size. Each is checkpointed.
    """
    left = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _state(left)
    while now != before:
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        far = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(lowest, "a").select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        left = near.where("a <> b").distinct().checkpoint()
        before, now = now, _state(left)
    return left.select(F.col("a").alias("id"), F.col("b").alias("main")).union(left.select("b", "b").distinct())


#: Rows that one task sorts or groups at once.
ROWS_PER_TASK = 1 << 19


def dealt(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """Deal the rows of a large table by ``keys`` to tasks of about ``ROWS_PER_TASK``, for joins and groups on them.

    Spark merges small partitions by their compressed bytes. Narrow rows compress so well that a
    task would get many millions, whose groups need far more memory. For keys without skew.
    ``count`` is how many rows count, if not those of ``rows``: for example, of what they were grouped from.
    """
    count = rows.count() if count is None else count
    if count <= 2 * ROWS_PER_TASK:
        return rows
    return rows.repartition(max(count // ROWS_PER_TASK, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
