"""All marts brought up to date run by run equal a full build, whatever the first run held."""

from __future__ import annotations

import uuid

import pytest

from starmart.plans import build, refresh
from starmart.plans.models import MART_MODELS
from starmart.plans.publish import Namespace
from starmart.plans.runs import RunTables
from tests.fixtures import edge_tables, write_tables

DAY = 86_400_000_000
YEAR = 365 * DAY


def _ns() -> str:
    return f"refresh_{uuid.uuid4().hex[:8]}"


def _differences(spark, a: str, b: str) -> set:
    return {(r["mart"], r["only_in_a"], r["only_in_b"]) for r in build.compare_namespaces(spark, a, b).collect() if r["only_in_a"] or r["only_in_b"]}


@pytest.fixture(scope="module")
def full(spark, odd) -> str:
    name = _ns()
    build.build_marts(spark, odd, name)
    return name


@pytest.mark.parametrize("marks", [[28 * YEAR], [10 * YEAR, 24 * YEAR + 17 * DAY, 26 * YEAR]])
def test_marts_equal_a_full_build(spark, odd, full, marks):
    name = _ns()
    for mark in marks:
        refresh.incremental_build(spark, odd, name, until=mark)
    changes = refresh.incremental_build(spark, odd, name).collect()
    assert _differences(spark, name, full) == set()
    assert any(r["order_count_before"] != r["order_count"] for r in changes)
    run = RunTables(Namespace(spark, name), refresh.MART_KEYS).published()
    again = refresh.incremental_build(spark, odd, name).collect()
    assert all(r["order_count_before"] == r["order_count"] and r["net_revenue_before"] == r["net_revenue"] for r in again)
    assert RunTables(Namespace(spark, name), refresh.MART_KEYS).published() == run


def test_new_rows_change_what_older_ones_gave(spark, monkeypatch):
    tables = edge_tables()
    folder, name, full = write_tables(tables), _ns(), _ns()
    refresh.incremental_build(spark, folder, name)
    before = Namespace(spark, name).table("fct_orders")
    late = "2024-02-01T00:00:00"
    # Made-up late rows: a header for a line without one, a copy of a header, a customer unknown so far, and a moved region.
    tables["raw_orders"] += [
        {"o_orderkey": 999, "o_custkey": 2, "o_orderdate": "2024-01-05", "o_loaded_at": late},
        {**tables["raw_orders"][0], "o_loaded_at": late},
        {"o_orderkey": None, "o_custkey": 1, "o_orderdate": "2024-01-05", "o_loaded_at": late},
    ]
    tables["raw_customer"].append({"c_custkey": 77, "c_name": "C77", "c_nationkey": 20, "c_loaded_at": late})
    folder = write_tables(tables)

    def stopped(self, run):
        raise RuntimeError("stopped before publishing, for the test")

    with monkeypatch.context() as patch:
        patch.setattr(RunTables, "publish", stopped)
        with pytest.raises(RuntimeError):
            refresh.incremental_build(spark, folder, name)
    assert Namespace(spark, name).table("fct_orders").count() == before.count() == 7
    changes = {(r[0], r[2].isoformat()): tuple(r)[3:5] for r in refresh.incremental_build(spark, folder, name).collect()}
    build.build_marts(spark, folder, full)
    assert _differences(spark, name, full) == set()
    assert changes[("BETA", "2024-04-01")] == (None, 1) and changes[(None, "2024-04-01")] == (2, 1)
    assert changes[("ALPHA", "2024-01-01")] == (3, 4)
    tables["raw_nation"][0]["n_name"] = "RENAMED"
    folder = write_tables(tables)
    refresh.incremental_build(spark, folder, name)
    build.build_marts(spark, folder, full)
    assert _differences(spark, name, full) == set()


def test_only_changed_orders_are_written(spark):
    tables = edge_tables()
    name = _ns()
    refresh.incremental_build(spark, write_tables(tables), name)
    tables["raw_lineitem"].append({**tables["raw_lineitem"][2], "l_linenumber": 9, "l_loaded_at": "2024-02-01T00:00:00"})
    refresh.incremental_build(spark, write_tables(tables), name)
    stored = RunTables(Namespace(spark, name), refresh.MART_KEYS)
    run = stored.published()
    added = {mart: stored.added(mart, run).count() for mart in MART_MODELS}
    assert {mart: count for mart, count in added.items() if count} == {
        "fct_order_line_items": 1,
        "fct_orders": 1,
        "mart_sales_by_nation_quarter": 1,
    }


def test_empty_tables(spark):
    name = _ns()
    assert refresh.incremental_build(spark, write_tables({}), name).count() == 0
    assert refresh.incremental_build(spark, write_tables(edge_tables()), name).count() == 4
