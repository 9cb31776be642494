"""The sales report as it stood at every month start, from one pass over the loads.

Every row counts from the first month start after its load. Headers, lines and customer rows of an
order therefore cut time into a few intervals, in which the order gives the report one amount.
Each interval adds its amount when it begins and takes it back when it ends; running sums of these
changes are the report of every month. The work grows with the rows, not with rows times months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import GROSS_REVENUE_TYPE, REPORT_NET_TYPE, gross_revenue, net_revenue, per_unit, quarter_start
from starmart.operators.sales import SALES_REPORT_COLUMNS

_GROUP = ["nation_name", "region_name", "order_quarter"]
_AMOUNTS = {"net": REPORT_NET_TYPE, "gross": GROSS_REVENUE_TYPE, "net_rows": "bigint", "gross_rows": "bigint"}


def _first() -> Column:
    """A day before all loads."""
    return F.lit("1000-01-01").cast("date")


def _last() -> Column:
    """A day after all loads: what has no end yet lasts until then."""
    return F.lit("9999-01-01").cast("date")


def first_month(loaded_at: str) -> Column:
    """The first month start (UTC) after a load; rows without a load time count from the beginning."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86_400).cast("int"))
    return F.coalesce(F.add_months(F.trunc(day, "month"), 1), _first())


def _summed(frame: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """Sums per key: of the amounts, and of further whole numbers."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in (_AMOUNTS | dict.fromkeys(more, "bigint")).items() if name in frame.columns]
    return frame.groupBy(*keys).agg(*sums)


def _running(frame: DataFrame, keys: list[str], month: str, *names: str) -> DataFrame:
    """Replace changes by their running sums, and add ``until``, the month of the next change."""
    order = Window.partitionBy(*keys).orderBy(month)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: F.sum(name).over(so_far).cast(_AMOUNTS.get(name, "bigint")) for name in names}
    return frame.withColumns(sums | {"until": F.coalesce(F.lead(month).over(order), _last())})


def _order_versions(raw_orders: DataFrame, raw_lineitem: DataFrame) -> DataFrame:
    """What the order fact held, interval by interval: headers with the totals of their lines."""
    headers = raw_orders.groupBy(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"), quarter_start("o_orderdate").alias("order_quarter"), first_month("o_loaded_at").alias("since")
    ).agg(F.count(F.lit(1)).alias("copies"))
    lines = raw_lineitem.where("l_orderkey IS NOT NULL").select(
        F.col("l_orderkey").alias("order_key"),
        first_month("l_loaded_at").alias("month"),
        net_revenue("l_extendedprice", "l_discount").alias("net"),
        gross_revenue("l_extendedprice", "l_discount", "l_tax").alias("gross"),
    )
    lines = lines.withColumns({f"{name}_rows": F.col(name).isNotNull().cast("bigint") for name in ("net", "gross")})
    lines = lines.fillna(0, ["net", "gross"]).withColumn("headers", F.lit(0).cast("bigint"))
    none = {name: F.lit(0).cast(kind) for name, kind in _AMOUNTS.items()}
    known = headers.where("order_key IS NOT NULL").select("order_key", F.col("since").alias("month"), *[value.alias(name) for name, value in none.items()], F.col("copies").alias("headers"))
    changes = _summed(lines.unionByName(known), ["order_key", "month"], "headers")
    totals = _running(changes, ["order_key"], "month", *_AMOUNTS, "headers")
    # A header stored k times repeats its lines k times, and every copy carries these totals.
    repeated = {name: (F.col(name) * F.col("headers")).cast(kind) for name, kind in _AMOUNTS.items()}
    paired = headers.join(totals.withColumns(repeated).drop("headers"), "order_key").where("month >= since").drop("since")
    unkeyed = headers.where("order_key IS NULL").withColumnRenamed("since", "month").withColumns(none | {"until": _last()})
    return paired.unionByName(unkeyed.select(*paired.columns))


def _customer_versions(raw_customer: DataFrame, dim_nations: DataFrame) -> DataFrame:
    """Customer rows with their geography from when they count; before a customer's first, a time without."""
    rows = raw_customer.select(F.col("c_custkey").alias("customer_key"), F.col("c_nationkey").alias("nation_key"), first_month("c_loaded_at").alias("begins"))
    named = rows.join(dim_nations.select("nation_key", "nation_name", "region_name"), "nation_key", "left")
    named = named.groupBy("customer_key", "nation_name", "region_name", "begins").agg(F.count(F.lit(1)).alias("times")).withColumn("ends", _last())
    unknown = rows.groupBy("customer_key").agg(F.min("begins").alias("ends")).select(
        "customer_key", F.lit(None).cast("string").alias("nation_name"), F.lit(None).cast("string").alias("region_name"), _first().alias("begins"), F.lit(1).cast("bigint").alias("times"), "ends"
    )
    return named.unionByName(unknown)


def _distinct_changes(changes: DataFrame, key: str, name: str) -> DataFrame:
    """When the number of different ``key`` values of a group changes, and by how much."""
    held = _summed(changes.where(F.col(key).isNotNull()), [*_GROUP, key, "month"], "rows")
    order = Window.partitionBy(*_GROUP, key).orderBy("month")
    there = (F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > 0).cast("bigint")
    counted = held.withColumn("there", there)
    return counted.select(*_GROUP, "month", (F.col("there") - F.coalesce(F.lag("there").over(order), F.lit(0))).alias(name))


def sales_report_history(raw_customer: DataFrame, raw_orders: DataFrame, raw_lineitem: DataFrame, dim_nations: DataFrame) -> DataFrame:
    """The sales report per nation, region and quarter ``as_of`` every month start.

    Months run from the first start after the earliest load to the first after the latest. A report
    holds the rows loaded before its day; months without loads repeat the figures before them.
    """
    versions = _order_versions(raw_orders, raw_lineitem)
    pairs = versions.join(_customer_versions(raw_customer, dim_nations), "customer_key", "left")
    copies = F.col("copies") * F.coalesce("times", F.lit(1))
    pairs = pairs.select(
        *_GROUP,
        "order_key",
        "customer_key",
        F.greatest("month", "begins").alias("month"),
        F.least("until", "ends").alias("until"),
        copies.alias("rows"),
        *[(F.col(name) * copies).cast(kind).alias(name) for name, kind in _AMOUNTS.items()],
    ).where("month < until")
    values = ["rows", *_AMOUNTS]
    edge = lambda month, sign: F.struct(F.col(month).alias("at"), *[(F.col(name) * sign).cast(_AMOUNTS.get(name, "bigint")).alias(f"change_{name}") for name in values])
    changes = pairs.select(*_GROUP, "order_key", "customer_key", F.inline(F.array(edge("month", 1), edge("until", -1)))).where(F.col("at") < _last())
    changes = changes.toDF(*_GROUP, "order_key", "customer_key", "month", *values)

    counted = ["order_count", "customer_count"]
    parts = [_summed(changes, [*_GROUP, "month"], "rows"), _distinct_changes(changes, "order_key", "order_count"), _distinct_changes(changes, "customer_key", "customer_count")]
    monthly = _summed(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).fillna(0, [*values, *counted]), [*_GROUP, "month"], "rows", *counted)
    running = _running(monthly, _GROUP, "month", *values, *counted).where("rows > 0")

    loads = [(raw_customer, "c_loaded_at"), (raw_orders, "o_loaded_at"), (raw_lineitem, "l_loaded_at")]
    months = reduce(DataFrame.union, [rows.agg(F.min(at).alias("low"), F.max(at).alias("high")) for rows, at in loads])
    low, high = months.agg(F.min("low").alias("low"), F.max("high").alias("high")).select(first_month("low"), first_month("high")).first()
    begin, end = F.greatest("month", F.lit(low)), F.least(F.add_months("until", -1), F.lit(high))
    as_of = F.explode(F.when(begin <= end, F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))))
    return running.select(
        as_of.alias("as_of"),
        *_GROUP,
        *counted,
        F.when(F.col("net_rows") > 0, F.col("net")).alias("net_revenue"),
        F.when(F.col("gross_rows") > 0, F.col("gross")).alias("gross_revenue"),
    ).withColumn("avg_order_value", per_unit("net_revenue", "order_count")).select("as_of", *SALES_REPORT_COLUMNS)
