"""Sinks and namespaces: round trips, replacement, isolation, failed writes, gating, deferral."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans import build, jobs
from starmart.plans.models import MART_MODELS, SalesModels, in_order
from starmart.plans.publish import Namespace
from tests.fixtures import edge_tables, write_tables


def _ns(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def edge_dir():
    return write_tables(edge_tables())


@pytest.fixture(scope="module")
def bigger_dir():
    tables = edge_tables()
    tables["raw_orders"].append(
        {"o_orderkey": 107, "o_custkey": 5, "o_orderdate": "2024-11-01", "o_loaded_at": "2024-02-01T00:00:00"}
    )
    return write_tables(tables)


def _counts(df):
    return {r["mart"]: r["row_count"] for r in df.collect()}


def test_round_trip_keeps_types_and_rows(spark, edge_dir):
    models = SalesModels.from_path(spark, edge_dir)
    ns = Namespace(spark, _ns("sink")).ensure()
    stored = build.sink_table(ns, "fct_orders", models.fct_orders)
    assert stored.schema == models.fct_orders.schema
    assert stored.exceptAll(models.fct_orders).count() == 0 and models.fct_orders.exceptAll(stored).count() == 0
    again = build.sink_table(ns, "fct_orders", models.fct_orders)
    assert again.count() == models.fct_orders.count()


def test_rerun_replaces_and_namespaces_stay_apart(spark, edge_dir, bigger_dir):
    a, b = _ns("env_a"), _ns("env_b")
    first = _counts(build.publish_namespace(spark, edge_dir, a).select("mart", "row_count"))
    _counts(build.publish_namespace(spark, edge_dir, b).select("mart", "row_count"))
    rerun = _counts(build.publish_namespace(spark, edge_dir, a).select("mart", "row_count"))
    assert rerun == first
    grown = _counts(build.publish_namespace(spark, bigger_dir, a).select("mart", "row_count"))
    assert grown["fct_orders"] == first["fct_orders"] + 1
    assert Namespace(spark, b).table("fct_orders").count() == first["fct_orders"]


def test_failed_write_keeps_published_rows(spark, edge_dir):
    ns = Namespace(spark, _ns("fail")).ensure()
    good = SalesModels.from_path(spark, edge_dir).fct_orders
    ns.publish("fct_orders", good)
    broken = good.withColumn("order_status", F.raise_error(F.lit("write interrupted for the test")))
    with pytest.raises(Exception):
        ns.publish("fct_orders", broken)
    assert ns.table("fct_orders").count() == good.count()


def test_build_marts_counts(spark, edge_dir):
    counts = _counts(build.build_marts(spark, edge_dir, _ns("build")))
    assert set(counts) == set(MART_MODELS)
    assert counts["fct_order_line_items"] == 7 and counts["fct_orders"] == 7
    assert counts["mart_sales_by_nation_quarter"] == 4


def test_build_checked_publishes_only_passing_marts(spark, edge_dir):
    ns = _ns("checked")
    clean = build.build_checked(spark, edge_dir, ns)
    assert clean.where("failures > 0").count() == 0
    tables = edge_tables()
    # A made-up later version of customer 1 breaks uniqueness of the customer key.
    tables["raw_customer"].append(
        {"c_custkey": 1, "c_name": "C1 moved", "c_nationkey": 20, "c_loaded_at": "2024-03-01T00:00:00"}
    )
    tables["raw_orders"].append(
        {"o_orderkey": 107, "o_custkey": 5, "o_orderdate": "2024-11-01", "o_loaded_at": "2024-02-01T00:00:00"}
    )
    results = build.build_checked(spark, write_tables(tables), ns)
    failing = {(r["model"], r["test"]) for r in results.where("failures > 0").collect()}
    assert failing == {("stg_customers", "unique"), ("dim_customers", "unique")}
    stored = Namespace(spark, ns)
    assert stored.table("dim_customers").count() == 5
    assert stored.table("mart_sales_by_nation_quarter").count() == 4
    assert stored.table("fct_orders").count() == 8


def test_deferred_rebuild_reads_the_base(spark, edge_dir):
    base, target = _ns("base"), _ns("change")
    build.build_marts(spark, edge_dir, base)
    full = build.deferred_rebuild(spark, edge_dir, base, target)["mart_sales_by_nation_quarter"]
    direct = SalesModels.from_path(spark, edge_dir).mart_sales_by_nation_quarter
    assert full.exceptAll(direct).count() == 0 and direct.exceptAll(full).count() == 0
    base_ns = Namespace(spark, base)
    moved = base_ns.table("dim_customers").withColumn(
        "nation_name", F.when(F.col("customer_key") == 2, F.lit("MOVED")).otherwise(F.col("nation_name"))
    )
    base_ns.publish("dim_customers", moved)
    changed = build.deferred_rebuild(spark, edge_dir, base, target)["mart_sales_by_nation_quarter"]
    assert changed.where("nation_name = 'MOVED'").count() == 1
    assert Namespace(spark, target).has("fct_orders") and not Namespace(spark, target).has("dim_customers")


def test_deferred_rebuild_requires_base_marts(spark, edge_dir):
    with pytest.raises(build.MissingMartError):
        build.deferred_rebuild(spark, edge_dir, _ns("empty_base"), _ns("target"))


def test_change_build_publishes_what_passes(spark, edge_dir):
    base, target = _ns("base"), _ns("change")
    build.build_marts(spark, edge_dir, base)

    def run(folder, changed=("dim_nations", "fct_orders"), base=base):
        return {r["mart"]: tuple(r)[1:] for r in build.change_build(spark, folder, base, target, changed).collect()}

    assert run(edge_dir) == {
        "dim_nations": (3, 0, True),
        "dim_customers": (5, 0, True),
        "dim_suppliers": (3, 0, True),
        "fct_orders": (7, 0, True),
        "mart_sales_by_nation_quarter": (4, 0, True),
    }
    tables = edge_tables()
    tables["raw_orders"].append(dict(tables["raw_orders"][0]))  # a repeated header breaks uniqueness
    dirty = write_tables(tables)
    found = run(dirty)
    assert found["fct_orders"] == (8, 1, False) and found["dim_customers"] == (5, 0, True)
    assert not found["mart_sales_by_nation_quarter"][2]
    assert Namespace(spark, target).table("fct_orders").count() == 7
    assert Namespace(spark, base).table("fct_orders").count() == 7
    assert run(dirty, changed=("mart_part_supply_by_nation",)).keys() == {"mart_part_supply_by_nation"}
    assert set(run(edge_dir, base=_ns("absent"))) == set(MART_MODELS)


def test_rows_are_compared_without_being_shuffled_whole(spark):
    a = spark.createDataFrame([("x", None, 0.0), ("x", None, 0.0), (None, "y", 1.5)], "one string, two string, amount double")
    b = spark.createDataFrame([("x", None, -0.0), (None, "x", 0.0), (None, "y", 1.5)], a.schema)
    found = build._difference_counts(a, b, "mart")
    assert [tuple(row) for row in found.collect()] == [("mart", 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(one" not in plan


def test_compare_namespaces(spark, edge_dir, bigger_dir):
    a, b = _ns("cmp_a"), _ns("cmp_b")
    build.build_marts(spark, edge_dir, a)
    build.build_marts(spark, edge_dir, b)
    same = {r["mart"]: (r["only_in_a"], r["only_in_b"]) for r in build.compare_namespaces(spark, a, b).collect()}
    assert set(same.values()) == {(0, 0)}
    build.build_marts(spark, bigger_dir, b)
    diff = {r["mart"]: (r["only_in_a"], r["only_in_b"]) for r in build.compare_namespaces(spark, a, b).collect()}
    assert diff["fct_orders"] == (0, 1)
    assert diff["dim_parts"] == (0, 0)


def test_views_count_rows_and_follow_their_inputs(spark):
    folder = write_tables(edge_tables())
    counts = {r["view_name"]: r["row_count"] for r in build.sink_view(spark, folder).collect()}
    assert counts["stg_lineitems"] == 7 and counts["int_order_line_items_joined"] == 7
    models = SalesModels.from_path(spark, folder)
    for name in ("int_lineitem_revenue", "int_partsupp_enriched", "stg_customers"):
        view, model = spark.table(name), models[name]
        assert view.schema == model.schema
        assert view.exceptAll(model).count() == 0 and model.exceptAll(view).count() == 0
    joined = spark.table("int_order_line_items_joined").drop("created_dttm", "updated_dttm")
    expected = models.int_order_line_items_joined.drop("created_dttm", "updated_dttm")
    assert joined.exceptAll(expected).count() == 0 and expected.exceptAll(joined).count() == 0
    tables = edge_tables()
    tables["raw_orders"].append({"o_orderkey": 999, "o_custkey": 1, "o_orderdate": "2024-05-01"})
    write_tables(tables, folder)
    assert spark.table("stg_orders").count() == 8
    assert spark.table("int_order_line_items_joined").where("order_key = 999 AND customer_key = 1").count() == 1


def test_publish_survives_folders_left_by_an_earlier_catalog(spark, edge_dir):
    name = _ns("leftover")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    # A slot folder the catalog does not know, as a catalog that did not outlive its session leaves it.
    leftover = os.path.join(warehouse, f"{name}.db", "fct_orders__a")
    os.makedirs(leftover)
    with open(os.path.join(leftover, "part-0.parquet"), "wb") as handle:
        handle.write(b"not data")
    ns = Namespace(spark, name).ensure()
    fact = SalesModels.from_path(spark, edge_dir).fct_orders
    stored = ns.publish("fct_orders", fact)
    assert stored.count() == fact.count()
    assert ns.live_slot("fct_orders") != "fct_orders__a"
    assert os.path.exists(os.path.join(leftover, "part-0.parquet"))


def test_report_in_several_files_keeps_its_order(spark, edge_dir):
    ns = Namespace(spark, _ns("order")).ensure()
    report = SalesModels.from_path(spark, edge_dir).mart_sales_by_nation_quarter
    expected = [tuple(r) for r in report.collect()]
    stored = ns.publish("mart_sales_by_nation_quarter", report.repartition(4))
    assert [tuple(r) for r in in_order("mart_sales_by_nation_quarter", stored).collect()] == expected
    assert [r[0] for r in expected] == sorted(r[0] for r in expected if r[0]) + [None] * sum(not r[0] for r in expected)


def test_stored_results_outlive_later_runs(spark, edge_dir, bigger_dir):
    first = jobs.fct_orders(spark, edge_dir)
    for folder in (edge_dir, bigger_dir, edge_dir):
        jobs.fct_orders(spark, folder)
    assert first.count() == 7
