"""Runnable jobs: each takes a Spark session and the folder of the raw extract.

Every job reads all rows of the raw sources under ``source_dir``. Reports, checks and staging
models are returned as lazy DataFrames. Dimensions, facts and marts are stored at once, each
extract's in a namespace of its own, and returned as read from there.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import baskets, checks, drift, duplicates, groups, history, loads, report_history, sales, sourcing, staging, supply, versions
from starmart.plans import build, incremental, refresh
from starmart.plans.models import SalesModels, in_order
from starmart.sources.raw import RawSources
from starmart.sources.raw import source_scan as _source_scan
from starmart.sources.schemas import LOAD_TIMES, SOURCE_NAMES
from starmart.streaming import jobs as streams


def _models(spark: SparkSession, source_dir: str) -> SalesModels:
    return SalesModels.from_path(spark, source_dir)


def _dealt_models(spark: SparkSession, source_dir: str) -> SalesModels:
    """The models over lines, headers, customers and offers that are dealt by key to tasks of bounded size."""
    models = _models(spark, source_dir)
    for name, key in (("stg_lineitems", "order_key"), ("stg_orders", "order_key"), ("stg_customers", "customer_key"), ("stg_partsupps", "part_key")):
        models.provide(name, groups.dealt(models[name], key))
    return models


def _own_namespace(purpose: str, source_dir: str) -> str:
    """The namespace of a job that replaces what its last run over the same extract stored."""
    return f"starmart_{purpose}_{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:10]}"


def _published(spark: SparkSession, source_dir: str, mart: str) -> DataFrame:
    """Build one mart, store it as a full replacement and return the stored rows in the mart's order."""
    models = SalesModels(RawSources(spark, source_dir), run_ts=build.build_start())
    namespace = build.Namespace(spark, _own_namespace("marts", source_dir))
    return in_order(mart, namespace.publish(mart, models[mart]))


# Scans and models ---------------------------------------------------------------------


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw order lines with their declared types, every stored row."""
    return _source_scan(spark, source_dir, "raw_lineitem")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers under business column names, one row per stored row."""
    return _models(spark, source_dir).stg_customers


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order headers under business column names, one row per stored row."""
    return _models(spark, source_dir).stg_orders


def stg_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines under business column names, one row per stored row."""
    return _models(spark, source_dir).stg_lineitems


def stg_nations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw nations under business column names."""
    return _models(spark, source_dir).stg_nations


def stg_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw regions under business column names."""
    return _models(spark, source_dir).stg_regions


def stg_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw suppliers under business column names, one row per stored row."""
    return _models(spark, source_dir).stg_suppliers


def stg_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw parts under business column names, one row per stored row."""
    return _models(spark, source_dir).stg_parts


def stg_partsupps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw supply offers under business column names, one row per stored row."""
    return _models(spark, source_dir).stg_partsupps


def int_lineitem_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its net and gross revenue."""
    return _models(spark, source_dir).int_lineitem_revenue


def int_order_line_items_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line paired with its order headers, with build stamps."""
    return _models(spark, source_dir).int_order_line_items_joined


def int_partsupp_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every supply offer with part attributes and supplier geography."""
    return _models(spark, source_dir).int_partsupp_enriched


def dim_nations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nation dimension: each nation with its region's key and name. Stored as a full replacement."""
    return _published(spark, source_dir, "dim_nations")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: each customer row with nation and region names. Stored as a full replacement."""
    return _published(spark, source_dir, "dim_customers")


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension: each supplier row with nation and region names. Stored as a full replacement."""
    return _published(spark, source_dir, "dim_suppliers")


def dim_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part dimension: the part catalog without its comment. Stored as a full replacement."""
    return _published(spark, source_dir, "dim_parts")


def fct_order_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line fact: every line with its order header, revenue and build stamps. Stored as a full replacement."""
    return _published(spark, source_dir, "fct_order_line_items")


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact: every header with line count, quantity and revenue of its lines. Stored as a full replacement."""
    return _published(spark, source_dir, "fct_orders")


def mart_sales_by_nation_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: sales per customer nation, region and calendar quarter. Stored as a full replacement."""
    return _published(spark, source_dir, "mart_sales_by_nation_quarter")


def mart_part_supply_by_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply per part and supplier nation: suppliers, units, offer costs. Stored as a full replacement."""
    return _published(spark, source_dir, "mart_part_supply_by_nation")


# Reports ------------------------------------------------------------------------------


def sales_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales report as it stood at every month start, to audit published figures."""
    m = _models(spark, source_dir)
    raw = [m.sources.table(name) for name in ("raw_customer", "raw_orders", "raw_lineitem")]
    return report_history.sales_report_history(*raw, m.dim_nations)


def sales_by_region_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer region and quarter."""
    m = _models(spark, source_dir)
    return sales.sales_by_region_quarter(m.fct_orders, m.dim_customers)


def sales_by_segment_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per market segment (as stored) and quarter."""
    m = _models(spark, source_dir)
    return sales.sales_by_segment_quarter(m.fct_orders, m.dim_customers)


def approx_sales_by_nation_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nation-quarter sales report with sketch-estimated distinct counts."""
    m = _models(spark, source_dir)
    return sales.approx_sales_by_nation_quarter(m.fct_orders, m.dim_customers)


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order revenue per nation."""
    m = _models(spark, source_dir)
    return sales.approx_order_value_percentiles(m.fct_orders, m.dim_customers)


def approx_heavy_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts on at least one percent of all order lines, with their line counts."""
    return sales.approx_heavy_parts(_models(spark, source_dir).stg_lineitems)


def top_customers_by_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest net revenue in each nation."""
    m = _models(spark, source_dir)
    return sales.top_customers_by_nation(m.fct_orders, m.dim_customers)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, first and last order date, net and gross revenue."""
    return sales.customer_order_summary(_models(spark, source_dir).fct_orders)


def customer_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts by quarter of first order: active customers and revenue per quarter."""
    return sales.customer_cohort_revenue(_models(spark, source_dir).fct_orders)


def nation_quarter_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter-over-quarter net revenue change per nation and region."""
    return sales.nation_quarter_growth(_models(spark, source_dir).mart_sales_by_nation_quarter)


def running_revenue_by_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative net revenue per nation and region over quarters."""
    return sales.running_revenue_by_nation(_models(spark, source_dir).mart_sales_by_nation_quarter)


def returned_revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order quarter: lines and revenue in total and for returned lines."""
    return sales.returned_revenue_by_quarter(_models(spark, source_dir).fct_order_line_items)


def brand_revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and revenue of order lines per part brand and quarter."""
    m = _models(spark, source_dir)
    return sales.brand_revenue_by_quarter(m.fct_order_line_items, m.dim_parts)


def supplier_revenue_by_nation_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revenue per supplier nation, region and order quarter."""
    m = _models(spark, source_dir)
    return sales.supplier_revenue_by_nation_quarter(m.fct_order_line_items, m.dim_suppliers)


def supplier_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: line revenue, cost of goods at offer cost, and margin."""
    m = _models(spark, source_dir)
    return sales.supplier_margin(m.fct_order_line_items, m.stg_partsupps)


def shipping_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ship mode: lines, late receipts and mean transit days."""
    return sales.shipping_delay_by_mode(_models(spark, source_dir).stg_lineitems)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys with no order header."""
    m = _models(spark, source_dir)
    return sales.customers_without_orders(m.stg_customers, m.stg_orders)


def parts_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part keys on no order line."""
    m = _models(spark, source_dir)
    return sales.parts_never_ordered(m.stg_parts, m.stg_lineitems)


def part_supply_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply per part and supplier region: suppliers, units, offer costs."""
    return supply.part_supply_by_region(_models(spark, source_dir).int_partsupp_enriched)


def cheapest_offer_per_part(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each part, the offers at its lowest unit cost."""
    m = _models(spark, source_dir)
    cheapest = supply.cheapest_offers(m.stg_partsupps)
    enriched = supply.int_partsupp_enriched(cheapest, m.stg_parts, m.stg_suppliers, m.stg_nations, m.stg_regions)
    return enriched.select("part_key", "supplier_key", "supply_cost", "supplier_name", "nation_name", "region_name")


def supplier_stock_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: offers, units on hand and stock value at cost."""
    return supply.supplier_stock_value(_models(spark, source_dir).stg_partsupps)


def sourcing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which suppliers should deliver the units on open order lines at the lowest cost, and what stock can't cover."""
    m = _models(spark, source_dir)
    return sourcing.sourcing_plan(m.stg_lineitems, m.stg_partsupps)


def parts_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts that at least three orders hold together, how often, and how much more often than chance."""
    return baskets.parts_bought_together(_models(spark, source_dir).stg_lineitems)


def offers_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in supply offers derived from the raw order lines."""
    return supply.offers_from_lines(RawSources(spark, source_dir).table("raw_lineitem"))


# Versions -----------------------------------------------------------------------------


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer with its validity period and the orders placed in it."""
    m = _models(spark, source_dir)
    return history.customer_history(m.sources.table("raw_customer"), m.dim_nations, m.fct_orders)


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers stored under several keys despite typing differences, each with one main key."""
    return duplicates.duplicate_customers(current_customers(spark, source_dir))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest loaded version of each customer."""
    return versions.current_customers(RawSources(spark, source_dir).table("raw_customer"))


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest loaded version of each order header."""
    return versions.current_orders(RawSources(spark, source_dir).table("raw_orders"))


# Data checks --------------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order headers whose order key is NULL."""
    return checks.check_not_null(_models(spark, source_dir).stg_orders, "order_key")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys held by more than one staged customer row."""
    return checks.check_unique(_models(spark, source_dir).stg_customers, "customer_key")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan foreign keys across the nine documented links."""
    return checks.check_relationships(_dealt_models(spark, source_dir).__getitem__)


def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (order key, line number) pairs of the line fact."""
    return checks.check_grain(_dealt_models(spark, source_dir).fct_order_line_items, ("order_key", "line_number"))


def check_row_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per join model: rows of its driving input and of the model."""
    return checks.check_row_parity(_models(spark, source_dir).__getitem__)


def grain_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model: key combinations that break its grain, and the extra rows."""
    return checks.grain_report(_dealt_models(spark, source_dir).__getitem__)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every stored column of every raw table, declared or not."""
    sources = RawSources(spark, source_dir)
    return checks.null_profile({name: spark.read.parquet(sources.path(name)) for name in SOURCE_NAMES})


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue totals across lines, facts and report, with orphan lines."""
    return checks.revenue_reconciliation(_models(spark, source_dir).__getitem__)


def _stored_marts(spark: SparkSession, source_dir: str, purpose: str, marts: tuple[str, ...]) -> build.Namespace:
    """Build just ``marts`` (in dependency order) into the job's own namespace and return it."""
    ns = build.Namespace(spark, _own_namespace(purpose, source_dir)).ensure()
    models = SalesModels(RawSources(spark, source_dir), run_ts=build.build_start(), fold_line_fact=False)
    build.write_marts(models, ns, marts)
    return ns


def check_order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-fact rows that disagree with their stored lines, after storing both facts."""
    stored = _stored_marts(spark, source_dir, "rollup", ("fct_order_line_items", "fct_orders"))
    return checks.check_order_rollup(stored.table("fct_orders"), stored.table("fct_order_line_items"))


def check_report_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters where the stored sales report disagrees with the stored order fact."""
    marts = ("dim_nations", "dim_customers", "fct_order_line_items", "fct_orders", "mart_sales_by_nation_quarter")
    stored = _stored_marts(spark, source_dir, "report", marts)
    return checks.check_report_rollup(stored.table("fct_orders"), stored.table("mart_sales_by_nation_quarter"))


# Builds, sinks and namespaces ---------------------------------------------------------


def _fresh_namespace(purpose: str) -> str:
    """A namespace name of its own for one run of a job that keeps marks or checkpoints."""
    return f"starmart_{purpose}_{uuid.uuid4().hex[:10]}"


def sink_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eleven staging and intermediate views; count the rows each returns."""
    return build.sink_view(spark, source_dir)


def sink_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact as a table (replacing any earlier one) and read it back."""
    ns = build.Namespace(spark, _own_namespace("sink", source_dir)).ensure()
    return build.sink_table(ns, "fct_orders", _models(spark, source_dir).fct_orders)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the eight marts into a namespace of its own and count their stored rows."""
    return build.build_marts(spark, source_dir, _own_namespace("build", source_dir))


PUBLISHED_NAMESPACE = "sales_published"


def publish_namespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the eight marts into the namespace ``sales_published``, replacing its
    earlier contents in place; rows per mart."""
    return build.publish_namespace(spark, source_dir, PUBLISHED_NAMESPACE)


def build_checked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, run the 31 data tests and publish passing marts; the test results."""
    return build.build_checked(spark, source_dir, _own_namespace("checked", source_dir))


def clean_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts from one current row per key, set other rows aside with reasons; the sales report, each sale counted once."""
    return build.clean_build(spark, source_dir, _own_namespace("clean", source_dir))


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build into a namespace of its own, then run the 31 data tests over it."""
    ns = _own_namespace("tested", source_dir)
    build.build_marts(spark, source_dir, ns)
    return build.run_data_tests(spark, source_dir, ns)


def deferred_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a base namespace, then rebuild the order fact and sales report into a target
    that reads every other mart from the base."""
    base, target = _own_namespace("base", source_dir), _own_namespace("change", source_dir)
    build.build_marts(spark, source_dir, base)
    return build.deferred_rebuild(spark, source_dir, base, target)["mart_sales_by_nation_quarter"]


def change_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a base namespace, then rebuild the nation dimension, the order fact and all that
    read them into a target, where only marts that pass their tests are published."""
    base = _own_namespace("change_base", source_dir)
    build.build_marts(spark, source_dir, base)
    return build.change_build(spark, source_dir, base, _own_namespace("change_target", source_dir), ("dim_nations", "fct_orders"))


def compare_namespaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two builds of the same sources compared mart by mart."""
    a, b = _own_namespace("a", source_dir), _own_namespace("b", source_dir)
    build.build_marts(spark, source_dir, a)
    build.build_marts(spark, source_dir, b)
    return build.compare_namespaces(spark, a, b)


# Incremental maintenance --------------------------------------------------------------


#: How much of the latest loads the incremental jobs leave for their second run, in microseconds.
LAST_MONTH = 30 * 86_400_000_000


def _in_two_runs(run: Callable[..., DataFrame], spark: SparkSession, source_dir: str, table: str, loaded_at: str) -> tuple[str, DataFrame]:
    """Load all but the last month into a namespace of its own, then merge the rest; return the namespace and the second result.

    Marks belong to one extract, so each call keeps its own.
    """
    namespace = _fresh_namespace("incremental")
    last = incremental.latest_load(RawSources(spark, source_dir).table(table), loaded_at)
    if last is not None:
        run(spark, source_dir, namespace, until=last - LAST_MONTH)
    return namespace, run(spark, source_dir, namespace)


def incremental_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order lines into the line fact in two runs, the second appending the last month; all stored rows."""
    namespace, _ = _in_two_runs(incremental.incremental_line_fact, spark, source_dir, "raw_lineitem", "l_loaded_at")
    return build.Namespace(spark, namespace).table("fct_order_line_items_appended")


def merge_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order fact, then merge the orders that the last month's loads changed; all stored rows."""
    return _in_two_runs(incremental.merge_order_facts, spark, source_dir, "raw_orders", "o_loaded_at")[1]


def upsert_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension, then upsert the last month's versions; all stored rows."""
    return _in_two_runs(incremental.upsert_customer_dimension, spark, source_dir, "raw_customer", "c_loaded_at")[1]


#: What the first run of ``incremental_build`` leaves for the second: rows loaded after the start of 1998 (UTC).
FIRST_RUN_UNTIL = dt.datetime(1998, 1, 1, tzinfo=dt.timezone.utc)


def incremental_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all marts from the rows loaded until 1998, then bring them up to date; how that changed the sales report."""
    namespace = _fresh_namespace("refreshed")
    refresh.incremental_build(spark, source_dir, namespace, until=int(FIRST_RUN_UNTIL.timestamp()) * 1_000_000)
    return refresh.incremental_build(spark, source_dir, namespace)


# Streaming ----------------------------------------------------------------------------


def _stream_of(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of ``source_dir``, one file or a folder of files, read as a stream of arriving files."""
    sources = RawSources(spark, source_dir)
    sources.table(name)  # raises if a required column is missing
    path = spark._jvm.org.apache.hadoop.fs.Path(sources.path(name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return streams.source_stream(spark, sources.path(name), name)
    return streams.source_stream(spark, source_dir, name, file_pattern=f"{name}.parquet")


def stream_line_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines into the line fact, joined with the stored order headers."""
    ns = build.Namespace(spark, _fresh_namespace("stream_lines")).ensure()
    checkpoint = f"{streams.checkpoint_root(spark)}/{ns.name}/line_fact"
    sources = RawSources(spark, source_dir)

    def headers() -> DataFrame:
        return staging.stg_orders(sources.table("raw_orders"))

    query = streams.start_line_fact(_stream_of(spark, source_dir, "raw_lineitem"), headers, ns, "line_fact", checkpoint)
    query.awaitTermination()
    return streams.stored_line_fact(ns, "line_fact")


def stream_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines into running per-order totals; return the current totals."""
    ns = build.Namespace(spark, _fresh_namespace("stream_totals")).ensure()
    checkpoint = f"{streams.checkpoint_root(spark)}/{ns.name}/order_totals"
    query = streams.start_order_totals(_stream_of(spark, source_dir, "raw_lineitem"), ns, "order_totals", checkpoint)
    query.awaitTermination()
    return streams.current_totals(ns.table("order_totals"))


def stream_sales_by_nation_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order headers and lines into the stored sales report; return the report."""
    ns = build.Namespace(spark, _fresh_namespace("stream_sales")).ensure()
    def dim_customers() -> DataFrame:
        return _models(spark, source_dir).dim_customers

    report = streams.SalesReportStream(ns, dim_customers, f"{streams.checkpoint_root(spark)}/{ns.name}/sales_report")
    return report.run_available(
        _stream_of(spark, source_dir, "raw_orders"), _stream_of(spark, source_dir, "raw_lineitem")
    )


# Load quality -------------------------------------------------------------------------


def restated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys loaded more than once, with their first and latest versions."""
    return loads.restated_orders(RawSources(spark, source_dir).table("raw_orders"))


def late_loaded_lines_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per ship quarter that loaded more than 30 days after shipping."""
    return loads.late_loaded_lines_by_quarter(RawSources(spark, source_dir).table("raw_lineitem"))


def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each measure and code column shifted from one month's loads to the next."""
    sources = RawSources(spark, source_dir)
    return drift.load_drift({name: (sources.table(name), loaded_at) for name, loaded_at in LOAD_TIMES.items()})
