"""Physical plans: no Python on the data path, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re
import uuid

import pytest

from starmart.operators import cleaning, groups
from starmart.plans import build, jobs
from starmart.plans.models import MART_MODELS, SalesModels
from starmart.plans.publish import Namespace
from starmart.sources.raw import RawSources

BATCH_JOBS = [
    "mart_sales_by_nation_quarter",
    "mart_part_supply_by_nation",
    "fct_orders",
    "fct_order_line_items",
    "dim_customers",
    "sales_by_region_quarter",
    "sales_by_segment_quarter",
    "approx_sales_by_nation_quarter",
    "approx_order_value_percentiles",
    "approx_heavy_parts",
    "top_customers_by_nation",
    "customer_order_summary",
    "customer_cohort_revenue",
    "nation_quarter_growth",
    "running_revenue_by_nation",
    "returned_revenue_by_quarter",
    "brand_revenue_by_quarter",
    "supplier_revenue_by_nation_quarter",
    "supplier_margin",
    "shipping_delay_by_mode",
    "customers_without_orders",
    "parts_never_ordered",
    "part_supply_by_region",
    "cheapest_offer_per_part",
    "supplier_stock_value",
    "offers_from_lines",
    "current_customers",
    "current_orders",
    "check_relationships",
    "grain_report",
    "null_profile",
    "revenue_reconciliation",
    "check_row_parity",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _planned(spark, folder: str, name: str):
    """The job's own plan; for a mart that of its rows, since the job returns a stored table."""
    return SalesModels.from_path(spark, folder)[name] if name in MART_MODELS else getattr(jobs, name)(spark, folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pairs(spark, sf001, name):
    text = plan_text(_planned(spark, sf001, name))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text, f"{name} plans {node}"


def _read_schemas(text: str, table: str) -> list[str]:
    found = []
    blocks = text.split("\n\n")
    for block in blocks:
        if f"{table}.parquet" in block and "ReadSchema" in block:
            found += re.findall(r"ReadSchema: struct<([^>]*)>", block)
    return found


def test_sales_report_reads_only_needed_line_columns(spark, sf001):
    text = plan_text(_planned(spark, sf001, "mart_sales_by_nation_quarter"))
    schemas = _read_schemas(text, "raw_lineitem")
    assert schemas, "no scan of raw_lineitem"
    for schema in schemas:
        columns = set(re.findall(r"(\w+):", schema))
        assert columns <= {"l_orderkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax"}, columns


def test_top_customers_limits_groups_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.top_customers_by_nation(spark, sf001), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_order_fact_aggregates_lines_before_joining(spark, sf001):
    text = plan_text(_planned(spark, sf001, "fct_orders"), "simple")
    line_scan = text.index("raw_lineitem.parquet")
    before_scan = text[:line_scan]
    nearest_aggregate = before_scan.rfind("partial_sum")
    nearest_exchange = before_scan.rfind("Exchange")
    assert nearest_aggregate > nearest_exchange, "line rows are shuffled before they are aggregated"


@pytest.fixture
def without_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_only_rows_of_repeated_keys_are_shuffled_for_cleaning(spark, sf001):
    raw = RawSources(spark, sf001).table("raw_lineitem")
    text = plan_text(cleaning.split_current(raw, cleaning.RULES["raw_lineitem"]), "simple")
    single = [line for line in text.splitlines() if line.startswith("   :")]
    assert single and not any("Exchange" in line for line in single)


def test_supply_per_part_is_grouped_where_its_rows_were_joined(spark, sf001, without_broadcasts):
    text = plan_text(_planned(spark, sf001, "mart_part_supply_by_nation"), "simple")
    assert "hashpartitioning" not in text[: text.index("SortMergeJoin")]


def test_lines_are_shuffled_without_their_revenue(spark, sf001, without_broadcasts):
    text = plan_text(_planned(spark, sf001, "fct_order_line_items"), "simple")
    assert "revenue" not in text[text.index("SortMergeJoin") :]


@pytest.mark.parametrize("name", ["check_grain", "grain_report", "check_relationships", "parts_bought_together"])
def test_checks_of_large_tables_deal_rows_to_tasks_of_bounded_size(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf001), "simple")


def test_no_stored_mart_is_dealt_by_a_skewed_key(spark, odd):
    ns_name = f"plans_{uuid.uuid4().hex[:8]}"
    build.build_marts(spark, odd, ns_name)
    ns = Namespace(spark, ns_name)
    for mart in ("fct_order_line_items", "fct_orders", "dim_customers"):
        assert "Bucketed: true" not in plan_text(ns.table(mart), "formatted")
