"""Sales reports over the order fact, the line fact and the dimensions.

Design rules followed throughout:

* Aggregate before joining where the semantics allow: lines are rolled up per lookup key
  (and quarter) before they meet a dimension, so the join shuffles aggregates, not lines.
* Exact distinct counts use ``count(distinct)``: Spark plans them as a two-level
  aggregation keyed by (group, value), so a hot group is spread over many tasks.
* Every NULL key is a group of its own, as in SQL ``GROUP BY``; text compares as stored.
* Sorting is only done where the report promises an order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import (
    GROSS_REVENUE_TYPE,
    QUANTITY_SUM_TYPE,
    REPORT_NET_TYPE,
    per_unit,
    quarter_start,
)

SALES_REPORT_COLUMNS = (
    "nation_name",
    "region_name",
    "order_quarter",
    "order_count",
    "customer_count",
    "net_revenue",
    "gross_revenue",
    "avg_order_value",
)


def orders_with_customers(fct_orders: DataFrame, dim_customers: DataFrame, *attrs: str) -> DataFrame:
    """Each order-fact row paired with every customer-dimension row of equal key.

    The order's own ``customer_key`` is kept; with no match the attributes are NULL.
    Only the columns the reports read are carried into the shuffle.
    """
    orders = fct_orders.select(
        "order_key",
        "customer_key",
        "order_date",
        quarter_start("order_date").alias("order_quarter"),
        "net_revenue",
        "gross_revenue",
    )
    return orders.join(dim_customers.select("customer_key", *attrs), on="customer_key", how="left")


def _sales_aggregates(paired: DataFrame, keys: list[str], with_average: bool = True) -> DataFrame:
    order_count = F.countDistinct("order_key")
    grouped = paired.groupBy(*keys).agg(
        order_count.alias("order_count"),
        F.countDistinct("customer_key").alias("customer_count"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum("gross_revenue").cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
    )
    if with_average:
        grouped = grouped.withColumn("avg_order_value", per_unit("net_revenue", "order_count"))
    return grouped


def _sorted(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def mart_sales_by_nation_quarter(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, customers, net and gross revenue and net revenue per order, per customer
    nation, region and calendar quarter, sorted by the three keys."""
    keys = ["nation_name", "region_name", "order_quarter"]
    paired = orders_with_customers(fct_orders, dim_customers, "nation_name", "region_name")
    return _sorted(_sales_aggregates(paired, keys).select(*SALES_REPORT_COLUMNS), *keys)


def sales_of_groups(fct_orders: DataFrame, dim_customers: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of the sales report for just these ``groups`` of nation, region and quarter, unsorted."""
    keys = ["nation_name", "region_name", "order_quarter"]
    paired = orders_with_customers(fct_orders, dim_customers, "nation_name", "region_name").alias("p")
    wanted = reduce(and_, [F.col(f"p.{key}").eqNullSafe(F.col(f"g.{key}")) for key in keys])
    return _sales_aggregates(paired.join(groups.alias("g"), wanted, "left_semi"), keys).select(*SALES_REPORT_COLUMNS)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order count and net revenue of every group of two sales reports, side by side.

    A group that one of them lacks has NULL there.
    """
    keys, measures = ["nation_name", "region_name", "order_quarter"], ["order_count", "net_revenue"]
    sides = F.struct(*measures)
    both = before.select(*keys, sides.alias("before"), F.lit(None).alias("after")).unionByName(
        after.select(*keys, F.lit(None).alias("before"), sides.alias("after"))
    )
    grouped = both.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return grouped.select(
        *keys,
        *[F.col(f"{side}.{measure}").alias(measure + suffix) for measure in measures for side, suffix in (("before", "_before"), ("after", ""))],
    )


def sales_by_region_quarter(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The sales report per customer region and quarter (distinct counts, not sums of nations)."""
    keys = ["region_name", "order_quarter"]
    paired = orders_with_customers(fct_orders, dim_customers, "region_name")
    return _sales_aggregates(paired, keys).select(*keys, *SALES_REPORT_COLUMNS[3:])


def sales_by_segment_quarter(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, customers, net and gross revenue per market segment (as stored) and quarter."""
    keys = ["market_segment", "order_quarter"]
    paired = orders_with_customers(fct_orders, dim_customers, "market_segment")
    return _sales_aggregates(paired, keys, with_average=False).select(*keys, *SALES_REPORT_COLUMNS[3:7])


def approx_sales_by_nation_quarter(
    fct_orders: DataFrame, dim_customers: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """The sales report with sketch estimates of the distinct order and customer counts.

    Revenue stays exact. The counts use DataSketches HLL sketches (``hll_sketch_agg``):
    they merge map-side, so no (group, value) shuffle is needed, they keep an exact list
    of hashed values while a group is small, and with ``lg_config_k`` = 14 the relative
    standard error of large counts is about 0.8%.
    """
    keys = ["nation_name", "region_name", "order_quarter"]
    paired = orders_with_customers(fct_orders, dim_customers, "nation_name", "region_name")

    def estimate(col: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    grouped = paired.groupBy(*keys).agg(
        estimate("order_key").alias("order_count"),
        estimate("customer_key").alias("customer_count"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum("gross_revenue").cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
    )
    return grouped.withColumn("avg_order_value", per_unit("net_revenue", "order_count")).select(
        *SALES_REPORT_COLUMNS
    )


def approx_order_value_percentiles(
    fct_orders: DataFrame, dim_customers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order net revenue per customer nation.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (relative rank error
    about 1/accuracy) and returns values that occur in the group.
    """
    paired = orders_with_customers(fct_orders, dim_customers, "nation_name")
    value = F.col("net_revenue").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    grouped = paired.groupBy("nation_name").agg(F.count(value).alias("orders"), q.alias("q"))
    return grouped.select(
        "nation_name",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def top_customers_by_nation(fct_orders: DataFrame, dim_customers: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` customers by net revenue per customer nation (NULL revenue last,
    ties by key). ``row_number() <= n`` lets Spark insert a partial per-task group limit
    before the shuffle, so each nation's final ranking sees at most n rows per task."""
    paired = orders_with_customers(fct_orders, dim_customers, "nation_name").where(
        F.col("customer_key").isNotNull()
    )
    revenue = paired.groupBy("nation_name", "customer_key").agg(
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue")
    )
    w = Window.partitionBy("nation_name").orderBy(F.desc_nulls_last("net_revenue"), F.asc("customer_key"))
    ranked = revenue.withColumn("customer_rank", F.row_number().over(w)).where(F.col("customer_rank") <= top_n)
    return ranked.select("nation_name", F.col("customer_rank").cast("int"), "customer_key", "net_revenue")


def customer_order_summary(fct_orders: DataFrame) -> DataFrame:
    """Per customer key of the order fact (NULL one row): distinct orders, first and last
    order date, and summed net and gross revenue of its fact rows."""
    return fct_orders.groupBy("customer_key").agg(
        F.countDistinct("order_key").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum("gross_revenue").cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
    )


def customer_cohort_revenue(fct_orders: DataFrame) -> DataFrame:
    """Cohorts by quarter of first order: active customers and net revenue per later quarter.

    Orders are first rolled up per (customer, quarter); a customer's cohort is its earliest
    quarter, found by a window over those rows, so each window partition holds one
    customer's quarters, never its orders.
    """
    activity = (
        fct_orders.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key", quarter_start("order_date").alias("order_quarter"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    cohort = F.min("order_quarter").over(Window.partitionBy("customer_key"))
    return (
        activity.withColumn("cohort_quarter", cohort)
        .groupBy("cohort_quarter", "order_quarter")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        )
    )


def nation_quarter_growth(sales_report: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of net revenue per nation and region of the sales report.

    The previous value is the report row exactly three months earlier; a gap is not filled.
    """
    rows = sales_report.where(F.col("order_quarter").isNotNull()).select(
        "nation_name", "region_name", "order_quarter", "net_revenue"
    )
    w = Window.partitionBy("nation_name", "region_name").orderBy("order_quarter")
    prev_quarter = F.lag("order_quarter").over(w)
    prev_net = F.lag("net_revenue").over(w)
    adjacent = prev_quarter == F.add_months(F.col("order_quarter"), -3)
    with_prev = rows.withColumn("prev_net_revenue", F.when(adjacent, prev_net))
    growth = F.when(
        F.col("prev_net_revenue") != 0,
        F.col("net_revenue").cast("double") / F.col("prev_net_revenue").cast("double") - F.lit(1.0),
    )
    return with_prev.withColumn("growth", growth)


def running_revenue_by_nation(sales_report: DataFrame) -> DataFrame:
    """Cumulative net revenue per nation and region over the quarters of the sales report."""
    rows = sales_report.where(F.col("order_quarter").isNotNull()).select(
        "nation_name", "region_name", "order_quarter", "net_revenue"
    )
    w = (
        Window.partitionBy("nation_name", "region_name")
        .orderBy("order_quarter")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("cumulative_net_revenue", F.sum("net_revenue").over(w).cast(REPORT_NET_TYPE))


def returned_revenue_by_quarter(line_fact: DataFrame) -> DataFrame:
    """Per order quarter: lines and net revenue in total and for returned ('R') lines."""
    returned = F.col("return_flag") == F.lit("R")
    return line_fact.groupBy(quarter_start("order_date").alias("order_quarter")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(returned, F.lit(1))).alias("returned_lines"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum(F.when(returned, F.col("net_revenue"))).cast(REPORT_NET_TYPE).alias("returned_net_revenue"),
    )


def _lines_per_key_and_quarter(line_fact: DataFrame, key: str, *measures: str) -> DataFrame:
    """Roll lines up per (lookup key, order quarter) before they meet a dimension."""
    aggs = [F.count(F.lit(1)).alias("line_count")]
    aggs += [F.sum(m).alias(m) for m in measures]
    return line_fact.groupBy(key, quarter_start("order_date").alias("order_quarter")).agg(*aggs)


def brand_revenue_by_quarter(line_fact: DataFrame, dim_parts: DataFrame) -> DataFrame:
    """Line count, quantity and net revenue per part brand (as stored) and order quarter.

    A part stored twice pairs twice, doubling its lines, as the row-level join would.
    """
    rolled = _lines_per_key_and_quarter(line_fact, "part_key", "quantity", "net_revenue")
    paired = rolled.join(dim_parts.select("part_key", "brand"), on="part_key", how="left")
    return paired.groupBy("brand", "order_quarter").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("quantity").cast(QUANTITY_SUM_TYPE).alias("total_quantity"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
    )


def supplier_revenue_by_nation_quarter(line_fact: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Line count, distinct suppliers and revenue per supplier nation, region and order quarter."""
    rolled = _lines_per_key_and_quarter(line_fact, "supplier_key", "net_revenue", "gross_revenue")
    paired = rolled.join(
        dim_suppliers.select("supplier_key", "nation_name", "region_name"), on="supplier_key", how="left"
    )
    return paired.groupBy("nation_name", "region_name", "order_quarter").agg(
        F.sum("line_count").alias("line_count"),
        F.countDistinct("supplier_key").alias("supplier_count"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum("gross_revenue").cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
    )


def offer_costs(stg_partsupps: DataFrame) -> DataFrame:
    """Lowest non-NULL unit cost per (part, supplier) pair of the supply offers."""
    return (
        stg_partsupps.where(F.col("supply_cost").isNotNull())
        .groupBy("part_key", "supplier_key")
        .agg(F.min("supply_cost").alias("offer_cost"))
    )


def supplier_margin(line_fact: DataFrame, stg_partsupps: DataFrame) -> DataFrame:
    """Per supplier: line revenue, cost of the goods sold at the offer's unit cost, margin.

    Lines are rolled up per (part, supplier) pair first; the offer cost is constant within a
    pair, so quantity × cost summed per line equals summed quantity × cost per pair.
    """
    costable = F.col("quantity").isNotNull() & F.col("net_revenue").isNotNull()
    pairs = (
        line_fact.where(F.col("supplier_key").isNotNull())
        .groupBy("supplier_key", "part_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("net_revenue").alias("net_revenue"),
            F.count(F.when(costable, F.lit(1))).alias("costable_lines"),
            F.sum(F.when(costable, F.col("quantity"))).alias("costable_quantity"),
            F.sum(F.when(costable, F.col("net_revenue"))).alias("costable_net"),
        )
    )
    costed = pairs.join(offer_costs(stg_partsupps), on=["part_key", "supplier_key"], how="left")
    has_cost = F.col("offer_cost").isNotNull() & (F.col("costable_lines") > 0)
    cost = F.col("costable_quantity") * F.col("offer_cost")
    return costed.groupBy("supplier_key").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum(F.when(has_cost, F.col("costable_lines")).otherwise(F.lit(0))).alias("costed_lines"),
        F.sum(F.when(has_cost, cost)).cast(REPORT_NET_TYPE).alias("supply_cost_total"),
        F.sum(F.when(has_cost, F.col("costable_net") - cost)).cast(REPORT_NET_TYPE).alias("margin"),
    )


def shipping_delay_by_mode(stg_lineitems: DataFrame) -> DataFrame:
    """Per ship mode (as stored): lines, lines received after their commit date, and mean
    days from shipping to receipt."""
    late = (
        F.col("receipt_date").isNotNull()
        & F.col("commit_date").isNotNull()
        & (F.col("receipt_date") > F.col("commit_date"))
    )
    return stg_lineitems.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.avg(F.datediff("receipt_date", "ship_date")).cast("double").alias("avg_transit_days"),
    )


def approx_heavy_parts(stg_lineitems: DataFrame, share: float = 0.01) -> DataFrame:
    """Parts on at least ``share`` of all order lines, with their line counts.

    The counts are exact (a map-side combined count per part), which satisfies any
    estimate tolerance; the threshold is a scalar subquery over the same lines.
    """
    total = stg_lineitems.select(F.count(F.lit(1))).scalar()
    counts = stg_lineitems.where(F.col("part_key").isNotNull()).groupBy("part_key").agg(
        F.count(F.lit(1)).alias("estimated_lines")
    )
    return counts.where(F.col("estimated_lines") >= total * F.lit(share))


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def customers_without_orders(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Distinct customer keys with no order; both sides are deduplicated before the anti join."""
    return _distinct_keys(stg_customers, "customer_key").join(
        _distinct_keys(stg_orders, "customer_key"), on="customer_key", how="left_anti"
    )


def parts_never_ordered(stg_parts: DataFrame, stg_lineitems: DataFrame) -> DataFrame:
    """Distinct part keys on no order line (with or without an order header)."""
    return _distinct_keys(stg_parts, "part_key").join(
        _distinct_keys(stg_lineitems, "part_key"), on="part_key", how="left_anti"
    )
