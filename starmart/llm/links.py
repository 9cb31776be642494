"""Groups of linked records: shared keys give candidate families, exact checks links, contraction components.

Everything stays distributed. A key, a family or a component may hold a large share of all
records: keys are aggregated before they are joined, families are checked in blocks, and
components shrink by contraction. Intermediate results go to the checkpoint folder, so that
lost executors cost no recomputation.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bitmap import bitmap_of_repeated, only_held


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all machines share; a temporary one where none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder and go on from there."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


#: A graph contracted to so few edges (two megabytes) is finished by a single task.
FEW_EDGES = 100_000


def _ranked(name: str, random: bool) -> Column:
    return F.struct((F.xxhash64(name) if random else F.lit(0)).alias("rank"), F.col(name).alias("node"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of a small graph reaches."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        path = []
        while above.setdefault(node, node) != node:
            path.append(node)
            node = above[node]
        above.update(dict.fromkeys(path, node))
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pa.RecordBatch.from_pydict({"a": list(above), "to": [top(node) for node in list(above)]}, schema=pa.schema([("a", pa.int64()), ("to", pa.int64())]))


def components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every node of ``edges (a, b)``; ``component`` is the smallest id it reaches.

    Each round maps every node to a neighbour and contracts the graph: first to that of the
    smallest id, which resolves stars at once, then to that of lowest random rank, so that long
    chains take a logarithmic number of rounds. A small rest is finished by one task.
    """
    left = stored(edges.select("a", "b").where("a <> b").distinct())
    rounds: list[DataFrame] = []
    while (count := left.count()) > FEW_EDGES:
        rank = partial(_ranked, random=bool(rounds))
        near = left.union(left.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("low"))
        near = stored(near.select("a", F.least("low", rank("a"))["node"].alias("to")))
        rounds.append(near)
        left = left.join(near, "a").select(F.col("to").alias("x"), "b")
        left = left.join(near.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
        left = stored(left.where("a <> b").distinct())
    if count or not rounds:
        rounds.append(left.coalesce(1).mapInArrow(_joined, "a long, to long"))
    label = rounds[-1].withColumnRenamed("to", "label")
    if len(rounds) == 1 and count:
        return stored(label.select(F.col("a").alias("id"), F.col("label").alias("component")))
    for near in reversed(rounds[:-1]):
        label = near.join(label.withColumnRenamed("a", "to"), "to", "left").select("a", F.coalesce("label", "to").alias("label"))
    lowest = label.groupBy("label").agg(F.min("a").alias("component"))
    return stored(label.join(lowest, "label").select(F.col("a").alias("id"), "component"))


def families(frame: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Return ``(id, component)`` for the ids that share keys, directly or through others.

    ``keys`` makes rows of ``key`` and ``id`` from the frame's batches; without it, the frame has
    them. An id has each of its keys once. Most keys belong to one id only: they are sorted out
    within the tasks that make them, before others are shuffled with their ids.
    """
    shared = only_held(frame, "key", bitmap_of_repeated(frame, "key", keys), rows=keys, schema="key long, id long")
    hubs = shared.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub")
    return components(shared.join(hubs, "key").select(F.col("id").alias("a"), F.col("hub").alias("b")))


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows that agree in ``names``, across batch borders."""
    kept, last = [], None
    for batch in batches:
        values = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        changes = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
        edges = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop == start:
                continue
            key = tuple(v[start] for v in values)
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            last = key
            kept.append(batch.slice(start, stop - start))
    if kept:
        yield pa.Table.from_batches(kept)


def connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it is connected with."""
    n = len(linked)
    labels, before = np.arange(n), None
    while before is None or (labels != before).any():
        before = labels
        labels = np.minimum(labels, np.where(linked, labels, n).min(axis=1))
        labels = labels[labels]
    return labels


def checked_links(family: DataFrame, records: DataFrame, check: Callable[[pa.Table], np.ndarray], block: int = 1000, apart: bool = True) -> DataFrame:
    """Return ``(id, component)`` of records that ``check`` links, directly or through others.

    ``check`` takes records of one family, ordered by id, and returns for each the number of
    the first record that it is linked with. A family of more than ``block`` records is dealt
    into blocks, and every two blocks are checked together in a task of their own: no task
    holds a whole large family, and no pair is left out. With ``apart`` false, a record may be
    in several families.
    """
    sizes = family.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    own = F.expr("pmod(xxhash64(id, 7), blocks)")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("own"))
    cells = F.transform(others, lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    placed = family.join(sizes, "component").withColumn("own", own)
    placed = placed.select("id", "component", "blocks", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(cells)).alias("cell"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, ["component", "cell"]):
            table = table.sort_by("id")
            ids, first = table["id"].to_numpy(), check(table)
            some = np.flatnonzero(first != np.arange(len(ids)))
            yield pa.RecordBatch.from_pydict({"a": ids[some], "b": ids[first[some]], "parted": np.full(len(some), table["blocks"][0].as_py() > 1)})

    tasks = int(family.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = placed.join(records, "id").repartition(tasks, "component", "cell").sortWithinPartitions("component", "cell")
    found = stored(rows.mapInArrow(links, "a long, b long, parted boolean"))
    if not apart:
        return components(found)
    whole = found.where("not parted")
    whole = whole.select(F.col("a").alias("id"), F.col("b").alias("component")).union(whole.select("b", "b")).distinct()
    return whole.union(components(found.where("parted")))
