"""How far the values of each column shifted from one month's loads to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The columns of codes; all decimal columns are examined besides.
CODES = {
    "raw_customer": ("c_mktsegment",),
    "raw_orders": ("o_orderstatus", "o_orderpriority"),
    "raw_lineitem": ("l_returnflag", "l_linestatus", "l_shipinstruct", "l_shipmode"),
}
#: Items that a sketch keeps per level: ranks are off by about 0.0006 then.
SKETCH_ITEMS = 4096
#: A month's measures are compared by so many quantiles, each standing for an equal share of the rows.
QUANTILES = 500
_KEYS = ["column_name", "load_month"]


def _month(loaded_at: str) -> Column:
    """The first day of the month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86_400).cast("int")), "month")


def _measure_months(raw: DataFrame, month: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Counts of decimal columns per month, and shares of their values from quantile sketches, which merge map-side."""
    sketch = lambda c: F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_ITEMS))
    monthly = raw.groupBy(month.alias("load_month")).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.struct(F.count(c).alias("filled"), sketch(c).alias("sketch")).alias(c) for c in columns]
    )
    tall = monthly.select("load_month", "row_count", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])))
    places = F.array(*[F.lit((k + 0.5) / QUANTILES) for k in range(QUANTILES)])
    values = tall.where("v.filled > 0").select(*_KEYS, F.explode(F.kll_sketch_get_quantile_double("v.sketch", places)).alias("value"))
    shares = values.groupBy(*_KEYS, "value").agg((F.count(F.lit(1)) / QUANTILES).alias("share"))
    return tall.select(*_KEYS, "row_count", "v.filled"), shares


def _code_months(raw: DataFrame, month: Column, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Counts of text columns per month, and the exact shares of their values."""
    tall = raw.select(month.alias("load_month"), F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = tall.groupBy(*_KEYS, "value").agg(F.count(F.lit(1)).alias("rows"))
    filled = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0))
    months = counts.groupBy(*_KEYS).agg(F.sum("rows").alias("row_count"), filled.alias("filled"))
    shares = counts.where("value IS NOT NULL").join(months, _KEYS).select(*_KEYS, "value", (F.col("rows") / F.col("filled")).alias("share"))
    return months, shares


def _with_gaps(months: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``gap`` to the months: the largest difference of running shares to the latest earlier month with values."""
    before = Window.partitionBy("column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.when(F.col("filled") > 0, F.col("load_month")), ignorenulls=True).over(before)
    pairs = months.withColumn("earlier", earlier).where("filled > 0 AND earlier IS NOT NULL").select(*_KEYS, "earlier")
    own = shares.join(pairs, _KEYS).select(*_KEYS, "value", "share")
    other = shares.withColumnRenamed("load_month", "earlier").join(pairs, ["column_name", "earlier"]).select(*_KEYS, "value", -F.col("share"))
    steps = own.union(other).groupBy(*_KEYS, "value").agg(F.sum("share").alias("step"))
    rising = Window.partitionBy(*_KEYS).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = steps.withColumn("apart", F.abs(F.sum("step").over(rising))).groupBy(*_KEYS).agg(F.least(F.max("apart"), F.lit(1.0)).alias("gap"))
    return months.join(gaps, _KEYS, "left")


def load_drift(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per column and month of loading: rows, NULLs, and the ``gap`` to the latest earlier month with values.

    ``tables`` holds raw tables with the name of their load-time column. The gap is the largest
    difference, over all values, between the two months' shares of rows up to that value: 0 for
    equal months, 1 for months without common ground. It is exact for codes and within 0.01 for
    measures. Rows without a load time are left out.
    """
    found = []
    for name, (raw, loaded_at) in tables.items():
        dated, month = raw.where(F.col(loaded_at).isNotNull()), _month(loaded_at)
        measures = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DecimalType)]
        for months, shares in (_measure_months(dated, month, measures), _code_months(dated, month, CODES[name])):
            found.append(
                _with_gaps(months, shares).select(
                    F.lit(name).alias("table_name"),
                    "column_name",
                    "load_month",
                    "row_count",
                    (F.col("row_count") - F.col("filled")).alias("null_count"),
                    "gap",
                )
            )
    return reduce(DataFrame.unionByName, found)
