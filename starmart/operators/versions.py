"""Latest loaded version per key of sources that receive restated rows.

The winner per key is found with one aggregation: ``max`` over a struct whose first field
is the load time, followed by the tie-breaking columns. Struct ordering compares fields
in order with NULL lowest, so the maximum is the row loaded last and, among rows loaded
at the same time, the one that sorts last with NULLs first. The aggregate merges
map-side, so a key with very many versions costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.staging import STAGED_COLUMNS


def latest_version(df: DataFrame, key: str, loaded_at: str, tie_break: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the latest ``loaded_at``, ties broken by
    the largest ``tie_break`` tuple (ascending order, NULLs first)."""
    rest = [c for c in df.columns if c not in (key, loaded_at, *tie_break)]
    winner = F.max(F.struct(F.col(loaded_at), *[F.col(c) for c in tie_break], *[F.col(c) for c in rest]))
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(winner.alias("__v"))
    return picked.select(key, *[F.col(f"__v.{c}").alias(c) for c in df.columns if c != key])


def _staged_with_load_time(raw: DataFrame, model: str, loaded_at: str, key: str, tie_break: Sequence[str]) -> DataFrame:
    latest = latest_version(raw, key, loaded_at, tie_break)
    return latest.select(
        *[F.col(src).alias(dst) for src, dst in STAGED_COLUMNS[model]],
        F.col(loaded_at).alias("loaded_at"),
    )


def current_customers(raw_customer: DataFrame) -> DataFrame:
    """The latest loaded version of each customer, under staged names, with its load time.

    Rows equal in key and load time are copies, so no further tie-break is needed.
    """
    return _staged_with_load_time(raw_customer, "stg_customers", "c_loaded_at", "c_custkey", ())


# Columns that order restated headers loaded at the same time; the last one wins.
ORDER_TIE_BREAK = (
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_custkey",
    "o_orderpriority",
    "o_clerk",
    "o_shippriority",
    "o_comment",
)


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """The latest loaded version of each order header, under staged names, with its load time."""
    return _staged_with_load_time(raw_orders, "stg_orders", "o_loaded_at", "o_orderkey", ORDER_TIE_BREAK)
