"""Parts that are ordered together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import groups

#: Parts of an order are paired in blocks of about this many.
BLOCK = 200


def parts_bought_together(stg_lineitems: DataFrame, least_orders: int = 3) -> DataFrame:
    """Pairs of parts that at least ``least_orders`` orders both hold, in both directions.

    An order holds the distinct part keys of its lines. ``confidence`` is the share of orders with
    ``part_key`` that also hold ``other_part_key``; ``lift`` compares it with the share among all
    orders. Lines without an order key count nowhere.

    Parts on fewer orders are dropped before pairs form. The parts of a large order are dealt into
    blocks, and each two blocks are paired apart, so that no task makes all pairs of an order.
    """
    held = stg_lineitems.where("order_key IS NOT NULL AND part_key IS NOT NULL").select("order_key", "part_key").distinct()
    orders = stg_lineitems.where("order_key IS NOT NULL").agg(F.countDistinct("order_key")).first()[0]
    counts = held.groupBy("part_key").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= least_orders)
    n_lines = stg_lineitems.count()
    frequent = groups.dealt(held.join(counts.select("part_key"), "part_key"), "order_key", count=n_lines)
    in_order = F.count(F.lit(1)).over(Window.partitionBy("order_key"))
    in_blocks = frequent.withColumn("blocks", F.ceil(in_order / BLOCK)).withColumn("block", F.pmod(F.xxhash64("part_key"), "blocks"))
    in_blocks = groups.dealt(in_blocks, "order_key", "block", count=n_lines)
    lists = in_blocks.groupBy("order_key", "block", "blocks").agg(F.collect_list("part_key").alias("parts"))
    # Every block meets itself and all others once; a cell is named by its two blocks.
    cells = lists.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.select("order_key", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "parts")
    # A task holds all different pairs of its orders, so their number is bounded.
    cells = groups.dealt(cells, "order_key", "a", "b", count=n_lines)
    met = cells.groupBy("order_key", "a", "b").agg(F.min(F.struct("block", "parts")).alias("one"), F.max(F.struct("block", "parts")).alias("two"))
    paired = met.select("a", "b", F.explode("one.parts").alias("x"), F.col("two.parts").alias("parts")).select("a", "b", "x", F.explode("parts").alias("y"))
    paired = paired.where("a < b OR x < y").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    both = paired.groupBy("x", "y").agg(F.count(F.lit(1)).alias("order_count")).where(F.col("order_count") >= least_orders)
    way = lambda one, other: F.struct(F.col(one).alias("part_key"), F.col(other).alias("other_part_key"))
    directed = both.select("order_count", F.inline(F.array(way("x", "y"), way("y", "x"))))
    others = counts.select(F.col("part_key").alias("other_part_key"), F.col("orders").alias("other_orders"))
    confidence = F.col("order_count") / F.col("orders")
    return directed.join(counts, "part_key").join(others, "other_part_key").select(
        "part_key",
        "other_part_key",
        "order_count",
        confidence.alias("confidence"),
        (confidence / (F.col("other_orders") / F.lit(orders))).alias("lift"),
    )
