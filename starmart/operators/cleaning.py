"""Splitting a dirty raw table into one current row per key and the rows set aside, with reasons."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.versions import ORDER_TIE_BREAK

CURRENT = "current"
SUPERSEDED = "superseded"
REPEATED = "repeated"
NO_KEY = "no key"


@dataclass(frozen=True)
class Current:
    """What makes a row of a raw table the current one: its key, and the columns whose largest values win, NULLs lowest."""

    keys: tuple[str, ...]
    order: tuple[str, ...] = ()


RULES = {
    "raw_customer": Current(("c_custkey",), ("c_loaded_at",)),
    "raw_orders": Current(("o_orderkey",), ("o_loaded_at", *ORDER_TIE_BREAK)),
    "raw_supplier": Current(("s_suppkey",)),
    "raw_part": Current(("p_partkey",)),
    "raw_lineitem": Current(("l_orderkey", "l_linenumber"), ("l_loaded_at", "l_extendedprice", "l_discount", "l_tax")),
}


#: Repeated keys are marked in so many bits, eight megabytes. Keys that share a bit only cost work.
_BITS = 1 << 26


def _may_recur(raw: DataFrame, keys: tuple[str, ...]) -> Column:
    """Whether other rows of ``raw`` may have the key of a row; never false if some do, or for a NULL in the key."""
    counts = raw.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    place = F.xxhash64(*keys).bitwiseAND(_BITS - 1)
    marked = counts.where("rows > 1").select(place.alias("place"))
    words = marked.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toPandas()
    bits = np.zeros(_BITS // 64, dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)

    @F.pandas_udf("boolean")
    def is_marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy(dtype=np.int64)
        return pd.Series(bits[at >> 6] >> (at & 63) & 1 == 1)

    return _any_null(keys) | is_marked(place)


def split_current(raw: DataFrame, rule: Current) -> DataFrame:
    """Return every distinct row of ``raw`` with a ``reason`` and its ``copies``.

    One row per key is ``current``, with one copy; its further copies are ``repeated``. Other rows
    of the key are ``superseded``; rows with a NULL in the key have ``no key``. The copies add up
    to the rows of ``raw``. Remaining ties are broken by all other columns, so a repeated run
    picks the same rows.

    A row whose key occurs once is current as it is: only rows of repeated keys are shuffled. Their
    copies collapse before anything else, and the current row is an aggregate: a key or row that
    occurs very often costs one row per task.
    """
    told = raw.withColumn("may_recur", _may_recur(raw, rule.keys))
    alone = told.where("NOT may_recur").select(*raw.columns, F.lit(CURRENT).alias("reason"), F.lit(1).cast("bigint").alias("copies"))
    return alone.unionByName(_split_repeated(told.where("may_recur").drop("may_recur"), rule))


def _split_repeated(raw: DataFrame, rule: Current) -> DataFrame:
    """``split_current`` for rows of which many share their key."""
    rest = [c for c in raw.columns if c not in (*rule.keys, *rule.order)]
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    keyed = ~_any_null(rule.keys)
    version = F.struct(*rule.order, *rest)
    latest = raw.where(keyed).groupBy(*rule.keys).agg(F.max(version).alias("latest"))
    matched = distinct.join(latest, list(rule.keys), "left").withColumn("is_current", keyed & version.eqNullSafe(F.col("latest")))
    part = lambda reason, copies: F.struct(F.lit(reason).alias("reason"), copies.cast("bigint").alias("copies"))
    parts = (
        F.when(~keyed, F.array(part(NO_KEY, F.col("copies"))))
        .when(~F.col("is_current"), F.array(part(SUPERSEDED, F.col("copies"))))
        .when(F.col("copies") > 1, F.array(part(CURRENT, F.lit(1)), part(REPEATED, F.col("copies") - 1)))
        .otherwise(F.array(part(CURRENT, F.lit(1))))
    )
    return matched.select(*raw.columns, F.inline(parts))


def _any_null(columns: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for column in columns:
        found = found | F.col(column).isNull()
    return found
