"""The tree of shared beginnings of conversations, with what sharing them saves.

A node is a distinct sequence of first turns. Turns are hashed with their place, so that the
hashes of a beginning add up (by exclusive or) and equal beginnings have equal sums. Conversations
are first grouped by blocks of several turns: equal blocks after an equal beginning are one row
from then on. Only where different blocks follow the same beginning are their turns grouped again,
to find how far these agree; all other nodes are read off a single block.

Figures over a subtree are sums over conversations. Every node belongs to its smallest member. A
node's subtree holds what its own conversation still has from there on, and all that belongs to
its other members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.links import stored

#: Turns of a block.
BLOCK = 4
#: Ids that agree but for so many low bits are joined to one text before they are hashed.
_LOW_BITS = 14
_NODE = ["x", "y"]


def turn_blocks(turns: DataFrame, block: int) -> DataFrame:
    """Blocks of consecutive turns per conversation: ``steps`` with the hash sums before and after each turn."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"), F.char_length(said[1]).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = hashed.withColumns({"depth": F.row_number().over(order), "ends": F.lead("a").over(order).isNull()})
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({"x": F.bit_xor("a").over(so_far), "y": F.bit_xor("b").over(so_far)})
    step = F.struct("depth", "x", "y", F.col("x").bitwiseXOR(F.col("a")).alias("from_x"), F.col("y").bitwiseXOR(F.col("b")).alias("from_y"), "chars")
    blocks = summed.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block")).agg(F.sort_array(F.collect_list(step)).alias("steps"), F.max("ends").alias("ends"))
    first, last = F.col("steps")[0], F.element_at("steps", -1)
    return blocks.select("*", first["from_x"].alias("from_x"), first["from_y"].alias("from_y"), last["x"].alias("x"), last["y"].alias("y"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per node but the root: its members' number and smallest id, and its last text's length."""
    begin = ["block", "from_x", "from_y"]
    distinct = blocks.groupBy(*begin, *_NODE).agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("steps").alias("steps"))
    distinct = stored(distinct)
    end = F.struct(*_NODE)
    forks = distinct.where("block > 0").groupBy(*begin).agg(F.min(end).alias("one"), F.max(end).alias("other")).where("one <> other").select(*begin, F.lit(True).alias("fork"))
    later = distinct.where("block > 0").join(forks, begin, "left")
    opened = distinct.where("block = 0").withColumn("fork", F.lit(True)).unionByName(later).select("n_convs", "conv_id", "fork", F.inline("steps"))
    split = opened.where("fork").groupBy("depth", *_NODE, "from_x", "from_y", "chars").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return split.unionByName(opened.where("fork IS NULL").drop("fork"))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each node; pieces come in order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"x": [node[0]], "y": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        found = []
        for x, y, ids in zip(*(batch[name].to_pylist() for name in ("x", "y", "ids"))):
            if node == (x, y):
                digest.update(b",")
            else:
                if node:
                    found.append(row())
                node, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield from found
    if node:
        yield row()


def _ends(ended: DataFrame) -> DataFrame:
    """Per node, the hash of the ids of all conversations that end there. Neighbouring ids are joined first, so that a common end is few rows."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ended.groupBy(*_NODE, F.shiftright("conv_id", _LOW_BITS).alias("piece")).agg(ids.alias("ids"))
    tasks = int(ended.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, *_NODE).sortWithinPartitions(*_NODE, "piece").mapInArrow(_hashes, "x long, y long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """Return every distinct beginning of conversations, from the empty one on, with what it shares.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns are ordered by
    ``turn``, null first; turns of equal number have an order that only depends on what they say. A
    null role or text counts as empty. ``conversations`` lists all ``conv_id``, if some have no turns.
    Columns:

    * ``conv_id``: the smallest conversation that begins like this, and ``depth``, its turns;
    * ``parent_conv_id``: that of the beginning without the last turn, null for the root;
    * ``n_convs``: how many conversations begin like this;
    * ``n_children``, ``n_leaves``: next turns, and ends without any, in the subtree;
    * ``saved_tokens``: characters that needn't be stored or computed again, if every text of the
      subtree is kept once instead of once per conversation;
    * ``ends_sha256``: hash of the ascending, comma-joined ids of the conversations that end here.

    An empty table gives no rows.
    """
    blocks = stored(turn_blocks(turns, block))
    every = (turns if conversations is None else conversations).select("conv_id").distinct()
    nodes = stored(_nodes(blocks))
    children = nodes.groupBy(F.col("from_x").alias("x"), F.col("from_y").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    grown = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]))
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}

    # What belongs to a conversation counts for all beginnings before its first own node.
    owners = grown.groupBy("conv_id").agg(F.min("depth").alias("owned"), *[F.sum(value).alias(name) for name, value in own.items()])
    passed = blocks.join(owners.where("owned > 1"), "conv_id").where(F.col("block") * block + 1 < F.col("owned"))
    passed = passed.select("owned", *own, F.inline(F.transform("steps", lambda s: F.struct(s["depth"].alias("depth"), s["x"].alias("x"), s["y"].alias("y"))))).where("depth < owned")
    others = passed.groupBy(*_NODE).agg(*[F.sum(name).alias(f"other_{name}") for name in own])
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = grown.withColumns({name: F.sum(value).over(onwards) for name, value in own.items()}).join(others, _NODE, "left")
    summed = summed.withColumns({name: F.col(name) + F.coalesce(f"other_{name}", F.lit(0)) for name in own})

    silent = every.join(turns.select("conv_id"), "conv_id", "left_anti")
    nowhere = silent.select("conv_id", F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    ends = stored(_ends(blocks.where("ends").select("conv_id", *_NODE).unionByName(nowhere)))
    no_ends = F.lit(hashlib.sha256().hexdigest())
    figures = ["depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    with_ends = summed.join(ends, _NODE, "left")
    top = every.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    parents = nodes.select(F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.col("conv_id").alias("parent_conv_id"))
    rows = with_ends.where("depth > 1").join(parents, ["from_x", "from_y"], "left")
    rows = rows.unionByName(with_ends.where("depth = 1").withColumn("parent_conv_id", top.select("conv_id").scalar()))
    rows = rows.select("conv_id", *[F.col(name).cast("long").alias(name) for name in figures], F.coalesce("ends_sha256", no_ends).alias("ends_sha256"))

    totals = owners.agg(F.coalesce(F.sum("n_leaves"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    count = lambda frame: frame.agg(F.count(F.lit(1))).scalar()
    at_root = ends.where("x = 0 AND y = 0").agg(F.max("ends_sha256")).scalar()
    root = top.select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs",
        count(nodes.where("depth = 1")).alias("n_children"),
        F.greatest(totals.select("n_leaves").scalar(), F.lit(1)).cast("long").alias("n_leaves"),
        totals.select("saved_tokens").scalar().cast("long").alias("saved_tokens"),
        F.coalesce(at_root, no_ends).alias("ends_sha256"),
    )
    return root.unionByName(rows)
