"""Bringing all eight stored marts up to date with the rows loaded since the last run.

Marts aren't cleaned: a header stored twice repeats its lines, a customer stored twice repeats
the orders in the report. So a new row also changes what older rows gave:

* a new header pairs with all lines of its order, also with those that had none before;
* a new header or line changes the totals of all headers of its order;
* a new customer row changes every quarter in which that customer ordered, and takes orders of a
  customer unknown so far out of the group without a nation.

A run takes back the rows of just these orders and report groups and stores them anew; all other
rows stay as they are (see ``starmart.plans.runs``). Nations, regions, suppliers, parts and
offers have no load times. Their fingerprints tell whether one changed; then the marts that read
it are replaced in full.

Rows count as new if they were loaded after the mark, the latest load time of the run before. The
feed must not add rows with earlier load times than that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import quarter_start
from starmart.operators import dims, lines, orders, sales, staging
from starmart.plans.build import build_start
from starmart.plans.models import MART_MODELS, MODEL_INPUTS, SalesModels
from starmart.plans.publish import Namespace
from starmart.plans.runs import Run, RunTables
from starmart.sources.raw import LoadedSources, RawSources
from starmart.sources.schemas import LOAD_TIMES, SOURCE_NAMES

MART_KEYS = {mart: () for mart in MART_MODELS} | {
    "dim_nations": ("nation_key",),
    "dim_customers": ("customer_key",),
    "dim_suppliers": ("supplier_key",),
    "dim_parts": ("part_key",),
    "fct_order_line_items": ("order_key",),
    "fct_orders": ("order_key",),
    "mart_sales_by_nation_quarter": ("nation_name", "region_name", "order_quarter"),
    "mart_part_supply_by_nation": ("part_key",),
}


def fingerprints(sources: RawSources, names: list[str]) -> dict[str, str]:
    """A number for the rows of each table, whatever their order: equal unless rows changed."""

    def of(name: str) -> DataFrame:
        table = sources.table(name)
        row = F.xxhash64(*table.columns).cast("decimal(20,0)")
        return table.agg(F.lit(name).alias("name"), F.concat_ws("/", F.count(F.lit(1)), F.sum(row)).alias("print"))

    return {row["name"]: row["print"] for row in reduce(DataFrame.unionByName, map(of, names)).collect()}


def _latest_load(sources: RawSources) -> int:
    """The latest load time of all tables, in microseconds since 1970 UTC; 0 without any."""
    loads = [sources.table(name).agg(F.unix_micros(F.max(column)).alias("at")) for name, column in LOAD_TIMES.items()]
    return reduce(DataFrame.unionByName, loads).agg(F.max("at")).first()[0] or 0


def _readers(changed: set[str]) -> set[str]:
    """The marts that read one of these raw tables, directly or through other models."""
    found = {model for model, source in staging.STAGING_SOURCE.items() if source in changed}
    for model, inputs in MODEL_INPUTS.items():  # inputs come before the models that read them
        if found & set(inputs):
            found.add(model)
    return found & set(MART_MODELS)


class _NewRows:
    """The rows of a run that were loaded after the mark, and the stored rows that they change."""

    def __init__(self, sources: LoadedSources, mark: int):
        self.mark = mark
        self.headers, self.lines, self.customers = (sources.table(name) for name in ("raw_orders", "raw_lineitem", "raw_customer"))
        by_header = self.new(self.headers, "o_loaded_at").select(F.col("o_orderkey").alias("order_key"), F.lit(True).alias("by_header"))
        by_line = self.new(self.lines, "l_loaded_at").select(F.col("l_orderkey").alias("order_key"), F.lit(False).alias("by_header"))
        keyed = by_header.unionByName(by_line).where("order_key IS NOT NULL")
        #: Orders with a new header or line; ``by_header`` says whether a header is among them.
        self.orders = keyed.groupBy("order_key").agg(F.max("by_header").alias("by_header")).checkpoint()

    def new(self, rows: DataFrame, loaded_at: str) -> DataFrame:
        return rows.where(F.col(loaded_at) > F.timestamp_micros(F.lit(self.mark)))

    def _changed(self, rows: DataFrame, key: str, orders: DataFrame) -> DataFrame:
        return rows.join(orders.select(F.col("order_key").alias(key)), key, "left_semi").select(*rows.columns)

    def line_fact(self, run_ts) -> tuple[DataFrame, DataFrame]:
        """New lines, and all lines of orders with a new header, each with its headers."""
        renewed = self.orders.where("by_header")
        fresh = self.new(self.lines, "l_loaded_at")
        older = self.lines.where(F.col("l_loaded_at").isNull() | (F.col("l_loaded_at") <= F.timestamp_micros(F.lit(self.mark))))
        taken = lines.int_lineitem_revenue(staging.stg_lineitems(fresh.unionByName(self._changed(older, "l_orderkey", renewed))))
        headers = staging.stg_orders(self._changed(self.headers, "o_orderkey", self.orders))
        return lines.int_order_line_items_joined(taken, headers, run_ts), renewed

    def order_fact(self) -> tuple[DataFrame, DataFrame]:
        """All headers of changed orders with their totals, and new headers without a key."""
        unkeyed = self.new(self.headers, "o_loaded_at").where("o_orderkey IS NULL")
        headers = self._changed(self.headers, "o_orderkey", self.orders).unionByName(unkeyed)
        own = lines.int_lineitem_revenue(staging.stg_lineitems(self._changed(self.lines, "l_orderkey", self.orders)))
        return orders.fct_orders_from_lines(staging.stg_orders(headers), own), self.orders

    def customer_rows(self, dim_nations: DataFrame) -> DataFrame:
        return dims.dim_customers(staging.stg_customers(self.new(self.customers, "c_loaded_at")), dim_nations)

    def report(self, tables: RunTables, last: Run, run: Run) -> tuple[DataFrame, DataFrame]:
        """The report groups that hold a changed order or customer before or after the run, counted anew."""
        fact, customers = tables.read("fct_orders", run), tables.read("dim_customers", run)
        gone = tables.read("fct_orders", last).join(self.orders, "order_key", "left_semi")
        renamed = fact.join(tables.added("dim_customers", run).select("customer_key"), "customer_key", "left_semi")
        spots = [rows.select("customer_key", quarter_start("order_date").alias("order_quarter")) for rows in (gone, tables.added("fct_orders", run), renamed)]
        spots = reduce(DataFrame.unionByName, spots).distinct().checkpoint()
        names = [spots.join(c.select("customer_key", "nation_name", "region_name"), "customer_key", "left") for c in (tables.read("dim_customers", last), customers)]
        groups = names[0].unionByName(names[1]).select(*MART_KEYS["mart_sales_by_nation_quarter"]).distinct().checkpoint()
        return sales.sales_of_groups(fact, customers, groups), groups


def incremental_build(spark: SparkSession, source_dir: str, namespace: str, until: int | None = None) -> DataFrame:
    """Bring the eight marts of ``namespace`` up to date; return the sales report before and after.

    The first run builds all marts. ``until`` (microseconds since 1970 UTC) leaves out rows loaded
    later, for a later run. Afterwards every mart holds the rows of a full build over the same raw
    rows. A run that finds nothing new writes nothing. All marts change at once, at the end: after
    a stop before that, readers see the old ones and the next run starts over.
    """
    tables = RunTables(Namespace(spark, namespace).ensure(), MART_KEYS)
    last = tables.published()
    found = RawSources(spark, source_dir)
    mark = max(_latest_load(found if until is None else LoadedSources(spark, source_dir, until)), last.notes.get("mark", 0))
    prints = fingerprints(found, [name for name in SOURCE_NAMES if name not in LOAD_TIMES])
    notes = {"mark": mark, **prints}
    report = "mart_sales_by_nation_quarter"
    if last.number and notes == last.notes:
        return sales.report_changes(tables.read(report, last), tables.read(report, last))

    sources = LoadedSources(spark, source_dir, mark)
    run_ts = build_start()
    models = SalesModels(sources, run_ts=run_ts, fold_line_fact=False)
    if not last.number:
        tables.create({mart: models[mart].schema for mart in MART_MODELS})
        last = Run(0, dict.fromkeys(MART_MODELS, 1))
    replaced = set(MART_MODELS) if not last.number else _readers({name for name, value in prints.items() if value != last.notes[name]})
    number = last.number + 1
    run = Run(number, {mart: number if mart in replaced else last.first[mart] for mart in MART_MODELS}, notes)
    fresh = _NewRows(sources, last.notes["mark"]) if last.number and mark > last.notes["mark"] else None
    for mart in MART_MODELS:
        rows, retracted = None, None
        if mart in replaced:
            rows = models[mart]
        elif fresh and mart == "fct_order_line_items":
            rows, retracted = fresh.line_fact(run_ts)
        elif fresh and mart == "fct_orders":
            rows, retracted = fresh.order_fact()
        elif fresh and mart == "dim_customers":
            rows = fresh.customer_rows(models["dim_nations"])
        elif fresh and mart == report:
            rows, retracted = fresh.report(tables, last, run)
        if rows is None:
            tables.clear(mart, run)
        else:
            tables.write(mart, run, rows, retracted)
        models.provide(mart, tables.read(mart, run))
    tables.publish(run)
    return sales.report_changes(tables.read(report, last), tables.read(report, run))
