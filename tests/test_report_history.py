"""Every month of the history equals a report over just the rows loaded until then."""

from __future__ import annotations

import datetime as dt

from starmart.plans import jobs
from starmart.plans.models import SalesModels
from starmart.sources.raw import LoadedSources
from tests.fixtures import edge_tables, write_tables


def _months_equal(spark, folder, months):
    found: dict = {}
    for row in jobs.sales_report_history(spark, folder).collect():
        found.setdefault(row[0], []).append(tuple(row)[1:])
    for month in months or sorted(found):
        until = int(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 - 1
        report = SalesModels(LoadedSources(spark, folder, until)).mart_sales_by_nation_quarter
        assert sorted(found[month], key=str) == sorted(map(tuple, report.collect()), key=str), month
    return found


def test_months_equal_reports_over_the_rows_loaded_before(spark, odd):
    found = _months_equal(spark, odd, [dt.date(1993, 2, 1), dt.date(1996, 7, 1), dt.date(1998, 3, 1)])
    months = sorted(found)
    assert months == [dt.date(y, m, 1) for y in range(1990, 2005) for m in range(1, 13) if months[0] <= dt.date(y, m, 1) <= months[-1]]
    current = jobs.mart_sales_by_nation_quarter(spark, odd).collect()
    assert sorted(found[months[-1]], key=str) == sorted(map(tuple, current), key=str)


def test_late_customers_headers_and_lines_move_old_quarters(spark):
    tables = edge_tables()
    # Made-up late loads; one falls on the very start of a month and counts from the next.
    tables["raw_customer"].append({"c_custkey": 77, "c_nationkey": 20, "c_loaded_at": "2024-03-01T00:00:00"})
    tables["raw_customer"].append({**tables["raw_customer"][0], "c_nationkey": 20, "c_loaded_at": "2024-04-09T00:00:00"})
    tables["raw_orders"].append({"o_orderkey": 999, "o_custkey": 2, "o_orderdate": "2024-01-05", "o_loaded_at": "2024-05-31T23:59:59"})
    tables["raw_orders"].append({**tables["raw_orders"][0], "o_custkey": 3, "o_loaded_at": "2024-06-02T00:00:00"})
    tables["raw_orders"].append({"o_orderkey": None, "o_custkey": 1, "o_orderdate": None, "o_loaded_at": "2024-06-02T00:00:00"})
    tables["raw_lineitem"].append({**tables["raw_lineitem"][0], "l_loaded_at": "2024-08-02T00:00:00"})
    found = _months_equal(spark, write_tables(tables), [])
    assert [str(m)[:7] for m in sorted(found)] == [f"2024-{m:02d}" for m in range(2, 10)]


def test_no_rows(spark):
    assert jobs.sales_report_history(spark, write_tables({})).count() == 0
