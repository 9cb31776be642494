"""Incremental maintenance of stored tables from rows loaded since the previous run.

Each job keeps a high-water mark of the load times it has processed. Readers see a view; a
run first writes its rows where the view doesn't look, then one statement replaces the view
and the mark recorded on it. A run stopped before that leaves the old rows and the old mark,
and the next run writes over what it left:

* the appended line fact writes each run into the partition named after the mark that it
  started from; the view shows the partitions of earlier marks than its own;
* the merged order fact keeps two slots for every order quarter; a run writes the quarters
  that hold a changed order into the slot not in use, other quarters stay as they are;
* the upserted customer dimension is written in full to the slot not in use (see
  ``starmart.plans.publish``).

Merges recompute only the affected keys, from all stored raw rows of those keys, and keep
every other stored row.

A mark is a load time in microseconds since 1970 in UTC, so that no machine's time zone enters
it. With ``until``, such a mark too, a run leaves out rows loaded later: that splits a large
first load into several runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import quarter_start
from starmart.operators import dims, lines, orders, staging, versions
from starmart.operators.dims import DIM_CUSTOMER_COLUMNS
from starmart.operators.lines import LINE_FACT_COLUMNS
from starmart.operators.orders import ORDER_FACT_COLUMNS
from starmart.plans.models import SalesModels
from starmart.plans.publish import Namespace
from starmart.sources.raw import RawSources

MARK_PROPERTY = "starmart.high_water_mark"
STORE_PROPERTY = "starmart.store"
QUARTERS_PROPERTY = "starmart.live_quarters"
APPENDED_LINE_COLUMNS = (*LINE_FACT_COLUMNS, "loaded_at")


def _parse_mark(text: str | None) -> int | None:
    return int(text) if text else None


def _after(column: str, mark: int | None) -> Column:
    if mark is None:
        return F.lit(True)
    return F.col(column) > F.timestamp_micros(F.lit(mark))


def _until(raw: DataFrame, column: str, mark: int | None) -> DataFrame:
    """Rows loaded up to ``mark``; those without a load time count as loaded first."""
    return raw if mark is None else raw.where(F.col(column).isNull() | ~_after(column, mark))


def latest_load(df: DataFrame, column: str) -> int | None:
    """The latest load time in ``df`` as a mark (one scalar brought to the driver)."""
    return df.agg(F.unix_micros(F.max(column))).first()[0]


def _properties(store: str, mark: int | None) -> dict[str, str]:
    return {STORE_PROPERTY: store} | ({MARK_PROPERTY: str(mark)} if mark is not None else {})


def lines_loaded_after(raw_lineitem: DataFrame, raw_orders: DataFrame, mark: int | None) -> DataFrame:
    """Lines loaded after ``mark`` with revenue and load time, paired with every header stored now."""
    fresh = staging.stage(raw_lineitem.where(_after("l_loaded_at", mark)), "stg_lineitems", {"l_loaded_at": "loaded_at"})
    revenue = lines.int_lineitem_revenue(fresh, keep=("loaded_at",))
    return lines.attach_headers(revenue, staging.stg_orders(raw_orders)).select(*APPENDED_LINE_COLUMNS)


def incremental_line_fact(
    spark: SparkSession,
    source_dir: str,
    namespace: str,
    table: str = "fct_order_line_items_appended",
    until: int | None = None,
) -> DataFrame:
    """Append the lines loaded after the stored mark, each with its headers and revenue.

    Returns the rows this run appended. The next mark is the latest load time among them.
    """
    ns = Namespace(spark, namespace).ensure()
    sources = RawSources(spark, source_dir)
    raw_lines = _until(sources.table("raw_lineitem"), "l_loaded_at", until)
    mark, store = _parse_mark(ns.property(table, MARK_PROPERTY)), ns.property(table, STORE_PROPERTY)
    new_mark = max((m for m in (latest_load(raw_lines, "l_loaded_at"), mark) if m is not None), default=None)
    since = 0 if mark is None else mark
    appended = lines_loaded_after(raw_lines, sources.table("raw_orders"), mark)
    if store is None:
        first = appended.withColumn("since", F.lit(since).cast("bigint"))
        store = ns.write_table(first, f"{table}__store", partition_by=("since",))
    else:
        ns.overwrite_partitions(store, appended, f"since = {since}")
    ns.point(table, store, _properties(store, new_mark), APPENDED_LINE_COLUMNS, f"since < {max(new_mark or 0, 1)}")
    return ns.table(store).where(F.col("since") == since).select(*APPENDED_LINE_COLUMNS)


def changed_order_keys(raw_orders: DataFrame, raw_lineitem: DataFrame, mark: int | None) -> DataFrame:
    """Distinct non-NULL order keys with a header or a line loaded after ``mark``."""
    from_headers = raw_orders.where(_after("o_loaded_at", mark)).select(F.col("o_orderkey").alias("order_key"))
    from_lines = raw_lineitem.where(_after("l_loaded_at", mark)).select(F.col("l_orderkey").alias("order_key"))
    return from_headers.unionByName(from_lines).where(F.col("order_key").isNotNull()).distinct()


def _quarter(date: str) -> Column:
    """The quarter of a date as partition text."""
    return F.coalesce(quarter_start(date).cast("string"), F.lit("none"))


def _values(df: DataFrame) -> list[str]:
    """Distinct quarters, of which a calendar has few."""
    return sorted(row[0] for row in df.distinct().collect())


def recomputed_orders(
    raw_orders: DataFrame, raw_lineitem: DataFrame, changed: DataFrame, unkeyed_quarters: list[str]
) -> DataFrame:
    """Order-fact rows of the ``changed`` keys and of all headers without a key in these quarters."""
    headers = raw_orders.join(changed.withColumnRenamed("order_key", "o_orderkey"), "o_orderkey", "left_semi")
    unkeyed = raw_orders.where(F.col("o_orderkey").isNull() & _quarter("o_orderdate").isin(unkeyed_quarters))
    order_lines = raw_lineitem.join(changed.withColumnRenamed("order_key", "l_orderkey"), "l_orderkey", "left_semi")
    return orders.fct_orders_from_lines(
        staging.stg_orders(headers.unionByName(unkeyed)),
        lines.int_lineitem_revenue(staging.stg_lineitems(order_lines)),
    )


def merge_order_facts(
    spark: SparkSession,
    source_dir: str,
    namespace: str,
    table: str = "fct_orders_incremental",
    until: int | None = None,
) -> DataFrame:
    """Upsert the stored order fact with orders loaded since its mark; return the stored result.

    A run recomputes the changed orders and rewrites only the quarters that hold one, before
    or after the change. Headers with a NULL key can't be told apart: if any was loaded after
    the mark, all of its quarter are read again and replace the stored ones. Changed keys and
    recomputed orders are checkpointed, since each is used several times.
    """
    ns = Namespace(spark, namespace).ensure()
    sources = RawSources(spark, source_dir)
    raw_orders = _until(sources.table("raw_orders"), "o_loaded_at", until)
    raw_lines = _until(sources.table("raw_lineitem"), "l_loaded_at", until)
    mark, store = _parse_mark(ns.property(table, MARK_PROPERTY)), ns.property(table, STORE_PROPERTY)
    loads = latest_load(raw_orders, "o_loaded_at"), latest_load(raw_lines, "l_loaded_at"), mark
    new_mark = max((m for m in loads if m is not None), default=None)
    quarter, columns = _quarter("order_date").alias("quarter"), [*ORDER_FACT_COLUMNS, "quarter", "slot"]
    if store is None:
        revenue = lines.int_lineitem_revenue(staging.stg_lineitems(raw_lines))
        fact = orders.fct_orders_from_lines(staging.stg_orders(raw_orders), revenue)
        fact = fact.select(*ORDER_FACT_COLUMNS, quarter, F.lit("a").alias("slot"))
        store = ns.write_table(fact, f"{table}__store", partition_by=("quarter", "slot"))
        live = {name: "a" for name in _values(ns.table(store).select("quarter"))}
    else:
        live = dict(part.split("/") for part in (ns.property(table, QUARTERS_PROPERTY) or "").split(",") if part)
        stored = ns.table(table).withColumn("quarter", _quarter("order_date"))
        changed = changed_order_keys(raw_orders, raw_lines, mark).checkpoint()
        fresh_unkeyed = raw_orders.where(F.col("o_orderkey").isNull() & _after("o_loaded_at", mark))
        unkeyed_quarters = _values(fresh_unkeyed.select(_quarter("o_orderdate")))
        recomputed = recomputed_orders(raw_orders, raw_lines, changed, unkeyed_quarters)
        recomputed = recomputed.select(*ORDER_FACT_COLUMNS, quarter).checkpoint()
        before = stored.join(changed, "order_key", "left_semi").select("quarter")
        touched = _values(before.unionByName(recomputed.select("quarter")))
        replaced = F.col("order_key").isNull() & F.col("quarter").isin(unkeyed_quarters)
        kept = stored.where(F.col("quarter").isin(touched) & ~replaced).join(changed, "order_key", "left_anti")
        rows = kept.select(*recomputed.columns).unionByName(recomputed)
        in_a = [name for name, slot in live.items() if slot == "a"]
        rows = rows.withColumn("slot", F.when(F.col("quarter").isin(in_a), "b").otherwise("a"))
        ns.overwrite_partitions(store, rows.select(*columns), "quarter, slot")
        filled = set(_values(kept.select("quarter").unionByName(recomputed.select("quarter"))))
        slots = {name: "b" if live.get(name) == "a" else "a" for name in filled}
        live = {name: slot for name, slot in live.items() if name not in touched} | slots
    parts = [f"{name}/{slot}" for name, slot in sorted(live.items())]
    shown = f"concat(quarter, '/', slot) IN ({', '.join(map(repr, parts))})" if parts else "false"
    properties = _properties(store, new_mark) | {QUARTERS_PROPERTY: ",".join(parts)}
    ns.point(table, store, properties, ORDER_FACT_COLUMNS, shown)
    return ns.table(table)


def upserted_customer_dimension(
    stored: DataFrame | None, raw_customer: DataFrame, dim_nations: DataFrame, mark: int | None
) -> DataFrame:
    """The stored customer dimension with the latest version of every customer loaded after
    ``mark`` replacing its stored rows (or inserted)."""
    current = versions.current_customers(raw_customer.where(_after("c_loaded_at", mark)))
    updates = dims.dim_customers(current, dim_nations)
    if stored is None:
        return updates
    kept = stored.select(*DIM_CUSTOMER_COLUMNS).join(updates.select("customer_key"), "customer_key", "left_anti")
    return kept.unionByName(updates)


def upsert_customer_dimension(
    spark: SparkSession,
    source_dir: str,
    namespace: str,
    table: str = "dim_customers_current",
    until: int | None = None,
) -> DataFrame:
    """Upsert the stored customer dimension with versions loaded since its mark."""
    ns = Namespace(spark, namespace).ensure()
    models = SalesModels(RawSources(spark, source_dir))
    raw_customer = _until(models.sources.table("raw_customer"), "c_loaded_at", until)
    mark = _parse_mark(ns.property(table, MARK_PROPERTY))
    stored = ns.table(table) if ns.has(table) else None
    new_mark = max((m for m in (latest_load(raw_customer, "c_loaded_at"), mark) if m is not None), default=None)
    merged = upserted_customer_dimension(stored, raw_customer, models.dim_nations, mark)
    props = {MARK_PROPERTY: str(new_mark)} if new_mark is not None else None
    return ns.publish(table, merged, properties=props)
