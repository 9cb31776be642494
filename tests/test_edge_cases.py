"""Hand-sized inputs with worked-out results, injected faults for every check, and empty inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.functions.measures import per_unit
from starmart.operators import checks
from starmart.plans import jobs
from starmart.plans.models import ALL_MODELS, SalesModels
from tests.fixtures import edge_tables, write_tables

Q1 = dt.date(2024, 1, 1)
Q2 = dt.date(2024, 4, 1)
Q4 = dt.date(2024, 10, 1)


@pytest.fixture(scope="module")
def edge_dir():
    return write_tables(edge_tables())


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_order_fact_measures(spark, edge_dir):
    got = {r["order_key"]: r for r in jobs.fct_orders(spark, edge_dir).collect()}
    assert len(got) == 7
    assert (got[100]["line_item_count"], got[100]["total_quantity"], got[100]["net_revenue"], got[100]["gross_revenue"]) == (
        2,
        D("3.00"),
        D("140.0000"),
        D("144.500000"),
    )
    assert (got[101]["net_revenue"], got[101]["gross_revenue"]) == (D("9.3093"), D("10.054044"))
    assert got[103]["net_revenue"] == D("190.0000") and got[103]["gross_revenue"] is None
    for no_lines in (102, 106):
        r = got[no_lines]
        assert (r["line_item_count"], r["total_quantity"], r["net_revenue"], r["gross_revenue"]) == (None,) * 4


def test_order_fact_plans_agree(spark, edge_dir):
    folded = SalesModels.from_path(spark, edge_dir).fct_orders
    via_line_fact = SalesModels.from_path(spark, edge_dir, fold_line_fact=False).fct_orders
    assert folded.exceptAll(via_line_fact).count() == 0
    assert via_line_fact.exceptAll(folded).count() == 0


def test_sales_report_rows(spark, edge_dir):
    got = _rows(
        jobs.mart_sales_by_nation_quarter(spark, edge_dir),
        "nation_name",
        "region_name",
        "order_quarter",
        "order_count",
        "customer_count",
        "net_revenue",
        "gross_revenue",
        "avg_order_value",
    )
    expected = sorted(
        [
            ("ALPHA", "EAST", Q1, 3, 2, D("149.3093"), D("154.554044"), D("49.769767")),
            ("BETA", "WEST", Q4, 1, 1, None, None, None),
            ("GAMMA", None, Q2, 1, 1, D("190.0000"), None, D("190.000000")),
            (None, None, Q2, 2, 2, D("70.0000"), D("70.800000"), D("35.000000")),
        ],
        key=repr,
    )
    assert got == expected


def test_sales_report_sorted_nulls_last(spark, edge_dir):
    names = [r["nation_name"] for r in jobs.mart_sales_by_nation_quarter(spark, edge_dir).collect()]
    assert names == ["ALPHA", "BETA", "GAMMA", None]


def test_supply_report_rows(spark, edge_dir):
    got = _rows(
        jobs.mart_part_supply_by_nation(spark, edge_dir),
        "part_key",
        "part_name",
        "nation_name",
        "region_name",
        "supplier_count",
        "total_available_quantity",
        "min_supply_cost",
        "avg_supply_cost",
        "max_supply_cost",
    )
    expected = sorted(
        [
            (1, "P1", "ALPHA", "EAST", 2, 30, D("5.00"), D("5.505000"), D("6.01")),
            (1, "P1", None, None, 2, 12, D("1.00"), D("5.000000"), D("9.00")),
            (2, "P2", "ALPHA", "EAST", 1, None, None, None, None),
            (9, None, "ALPHA", "EAST", 1, 1, D("2.00"), D("2.000000"), D("2.00")),
        ],
        key=repr,
    )
    assert got == expected


def test_nation_dimension_takes_region_key_from_region(spark, edge_dir):
    got = {r["nation_name"]: r["region_key"] for r in jobs.dim_nations(spark, edge_dir).collect()}
    assert got == {"ALPHA": 1, "BETA": 2, "GAMMA": None}


def test_line_fact_keeps_every_line_with_one_stamp(spark, edge_dir):
    fact = jobs.fct_order_line_items(spark, edge_dir)
    assert fact.count() == 7
    stamps = fact.select("created_dttm", "updated_dttm").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == stamps[0][1]
    orphan = fact.where("order_key = 999").collect()[0]
    assert orphan["customer_key"] is None and orphan["net_revenue"] == D("70.0000")


def test_declared_tests_pass_on_clean_input(spark, edge_dir):
    results = checks.run_data_tests(SalesModels.from_path(spark, edge_dir).__getitem__)
    rows = results.collect()
    assert len(rows) == 31
    assert all(r["failures"] == 0 for r in rows)


def test_relationships_find_every_orphan(spark, edge_dir):
    got = _rows(jobs.check_relationships(spark, edge_dir), "link", "child_key", "child_rows")
    assert got == sorted(
        [
            ("lines_orders", 999, 1),
            ("orders_customers", 77, 1),
            ("customers_nations", 99, 1),
            ("suppliers_nations", 99, 1),
            ("nations_regions", 9, 1),
            ("offers_parts", 9, 1),
            ("offers_suppliers", 88, 1),
        ],
        key=repr,
    )


def test_null_customer_keys_fail_not_null_only(spark):
    # Made-up customers without a key, for the test.
    tables = edge_tables()
    tables["raw_customer"] += [{"c_custkey": None, "c_name": "X", "c_loaded_at": "2024-01-02T00:00:00"}] * 2
    models = SalesModels.from_path(spark, write_tables(tables))
    assert checks.check_not_null(models.stg_customers, "customer_key").count() == 2
    assert checks.check_unique(models.stg_customers, "customer_key").count() == 0
    failures = {
        (r["model"], r["test"]): r["failures"] for r in checks.run_data_tests(models.__getitem__).collect()
    }
    assert failures[("stg_customers", "not_null")] == 2
    assert failures[("stg_customers", "unique")] == 0


def test_repeated_header_multiplies_lines(spark):
    tables = edge_tables()
    tables["raw_orders"].append(dict(tables["raw_orders"][0]))
    folder = write_tables(tables)
    models = SalesModels.from_path(spark, folder)
    dup = checks.check_unique(models.stg_orders, "order_key").collect()
    assert [(r["order_key"], r["n"]) for r in dup] == [(100, 2)]
    parity = {r["model"]: (r["input_rows"], r["output_rows"]) for r in jobs.check_row_parity(spark, folder).collect()}
    assert parity["int_order_line_items_joined"] == (7, 9)
    for plan in (models.fct_orders, SalesModels.from_path(spark, folder, fold_line_fact=False).fct_orders):
        rows = plan.where("order_key = 100").collect()
        assert [(r["line_item_count"], r["net_revenue"]) for r in rows] == [(4, D("280.0000"))] * 2


def test_repeated_line_breaks_grain_but_not_tests(spark):
    tables = edge_tables()
    tables["raw_lineitem"].append(dict(tables["raw_lineitem"][0]))
    folder = write_tables(tables)
    got = [(r["order_key"], r["line_number"], r["n"]) for r in jobs.check_grain(spark, folder).collect()]
    assert got == [(100, 1, 2)]
    results = checks.run_data_tests(SalesModels.from_path(spark, folder).__getitem__).collect()
    assert all(r["failures"] == 0 for r in results)


def test_order_rollup_finds_changed_order_and_orphan_lines(spark, edge_dir):
    models = SalesModels.from_path(spark, edge_dir, fold_line_fact=False)
    changed = models.fct_orders.withColumn(
        "net_revenue",
        F.when(F.col("order_key") == 101, F.col("net_revenue") + F.lit(1)).otherwise(F.col("net_revenue")),
    )
    got = _rows(checks.check_order_rollup(changed, models.fct_order_line_items), "order_key", "stored_net_revenue")
    assert got == sorted([(101, D("10.3093")), (999, None)], key=repr)


def test_report_rollup_finds_dropped_group(spark, edge_dir):
    models = SalesModels.from_path(spark, edge_dir)
    report = models.mart_sales_by_nation_quarter.where(F.col("nation_name").isNull() | (F.col("nation_name") != "BETA"))
    got = checks.check_report_rollup(models.fct_orders, report).collect()
    assert [(r["order_quarter"], r["fact_order_count"], r["report_order_count"]) for r in got] == [(Q4, 1, None)]


def test_empty_sources_give_empty_models_and_zero_failures(spark):
    folder = write_tables({})
    models = SalesModels.from_path(spark, folder)
    for name in ALL_MODELS:
        assert models[name].count() == 0, name
    rows = checks.run_data_tests(models.__getitem__).collect()
    assert len(rows) == 31 and all(r["failures"] == 0 for r in rows)
    grain = checks.grain_report(models.__getitem__).collect()
    assert all(r["repeated_keys"] == 0 and r["extra_rows"] == 0 for r in grain)


def test_per_order_average_rounds_half_up_to_six_places(spark):
    rows = [(D("2.0000"), 3), (D("1.0000"), 3), (D("0.0000005"), 1), (D("5.0000"), 0), (None, 2)]
    df = spark.createDataFrame(rows, "net decimal(38,7), n bigint")
    got = [r[0] for r in df.select(per_unit("net", "n")).collect()]
    assert got == [D("0.666667"), D("0.333333"), D("0.000001"), None, None]
