"""Cleaning splits raw rows without losing one, and the marts built from what is kept pass all tests."""

from __future__ import annotations

import itertools
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import cleaning, history, sourcing
from starmart.plans import build, jobs
from starmart.plans.publish import Namespace
from starmart.sources.raw import RawSources
from tests.fixtures import edge_tables, write_tables


@pytest.fixture(scope="module")
def cleaned(spark, odd):
    name = f"clean_{uuid.uuid4().hex[:8]}"
    return name, build.clean_build(spark, odd, name)


def test_kept_and_quarantined_rows_are_the_raw_rows(spark, odd, cleaned):
    ns, sources = Namespace(spark, cleaned[0]), RawSources(spark, odd)
    for name, rule in cleaning.RULES.items():
        raw, stored = sources.table(name), ns.table(f"split_{name}")
        counted = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
        again = stored.groupBy(*raw.columns).agg(F.sum("copies").alias("copies"))
        assert again.exceptAll(counted).isEmpty() and counted.exceptAll(again).isEmpty()
        kept = stored.where("reason = 'current'")
        assert kept.count() == kept.select(*rule.keys).distinct().count() == raw.dropna(subset=list(rule.keys)).select(*rule.keys).distinct().count()
        assert ns.table(f"quarantined_{name}").count() + kept.count() == stored.count()
    assert ns.table("quarantine").agg(F.sum("row_count")).first()[0] > 0


def test_sales_are_counted_once(spark, odd, cleaned):
    ns, report = Namespace(spark, cleaned[0]), cleaned[1]
    assert ns.table("data_tests").count() == 31 and ns.table("data_tests").where("failures > 0").isEmpty()
    orders = RawSources(spark, odd).table("raw_orders").select("o_orderkey").dropna().distinct().count()
    assert report.agg(F.sum("order_count")).first()[0] == orders
    latest = jobs.current_orders(spark, odd).drop("loaded_at")
    stored = ns.table("fct_orders")
    assert latest.select(*stored.columns[:7]).exceptAll(stored.select(*stored.columns[:7])).isEmpty()


def test_copies_change_nothing_and_ties_go_to_the_higher_price(spark):
    tables = edge_tables()
    line = tables["raw_lineitem"][0]
    tables["raw_lineitem"] += [{**line, "l_extendedprice": None}, {**line, "l_extendedprice": "101.00", "l_tax": None}, {**line, "l_linenumber": None}]
    report = build.clean_build(spark, write_tables(tables), f"clean_{uuid.uuid4().hex[:8]}").collect()
    for name in ("raw_lineitem", "raw_orders", "raw_customer", "raw_supplier"):
        tables[name] += tables[name]
    name = f"clean_{uuid.uuid4().hex[:8]}"
    assert build.clean_build(spark, write_tables(tables), name).collect() == report
    fact = Namespace(spark, name).table("fct_order_line_items")
    assert [r[0] for r in fact.where("order_key = 100 AND line_number = 1").select("extended_price").collect()] == [Decimal("101.00")]


def test_history_has_no_gaps(spark, odd):
    found = jobs.customer_history(spark, odd)
    assert found.where("valid_to IS NULL").count() == found.select("customer_key").distinct().count()
    ends = found.where("valid_to IS NOT NULL").select("customer_key", F.col("valid_to").alias("valid_from"))
    assert ends.join(found, ["customer_key", "valid_from"], "left_anti").isEmpty()
    rows = RawSources(spark, odd)
    twice = rows.table("raw_customer").union(rows.table("raw_customer"))
    again = history.customer_history(twice, jobs._models(spark, odd).dim_nations, jobs._models(spark, odd).fct_orders)
    assert again.exceptAll(found).isEmpty() and found.exceptAll(again).isEmpty()


def test_orders_belong_to_the_version_of_their_day(spark):
    customers = [(1, "2024-01-10 23:59:59"), (1, "2024-03-01 00:00:00"), (1, "2024-03-01 12:00:00"), (2, "2024-06-01 00:00:00")]
    versions = spark.createDataFrame(customers, "customer_key long, at string").select("customer_key", F.to_timestamp("at").alias("valid_from"))
    days = ["2023-12-31", "2024-01-10", "2024-02-29", "2024-03-01", "2024-07-01"]
    rows = [(key, day) for key in (1, 2, 3) for day in days]
    asked = spark.createDataFrame(rows, "customer_key long, day string").select("customer_key", F.to_date("day").alias("order_date"))
    held = {(r[0], str(r[1])): str(r[2]) for r in history.versions_on(versions, asked).collect()}
    assert held == {
        **{(1, day): customers[0][1] for day in days[:3]},
        **{(1, day): customers[2][1] for day in days[3:]},
        **{(2, day): customers[3][1] for day in days},
    }


def test_plan_is_the_cheapest_that_covers_most(spark):
    rng = random.Random(2)
    needs = {part: rng.randint(0, 7) for part in range(40)}
    offers = [(part, s, rng.randint(0, 3), rng.randint(1, 4)) for part in needs for s in rng.choices(range(3), k=rng.randint(0, 4))]
    lines = spark.createDataFrame([(p, "O", n) for p, n in needs.items()] + [(p, "F", 9) for p in needs], "part_key long, line_status string, quantity int")
    stock = spark.createDataFrame(offers, "part_key long, supplier_key long, available_quantity long, supply_cost int")
    stock = stock.withColumn("supply_cost", F.col("supply_cost").cast("decimal(12,2)"))
    plan = sourcing.sourcing_plan(lines.withColumn("quantity", F.col("quantity").cast("decimal(12,2)")), stock).collect()
    for part, need in needs.items():
        own = [r for r in plan if r["part_key"] == part]
        assert sum(r["planned_quantity"] for r in own) == need
        usable = [o for o in offers if o[0] == part]
        choices = [c for c in itertools.product(*[range(o[2] + 1) for o in usable]) if sum(c) <= need]
        most = max(sum(c) for c in choices)
        best = min(sum(n * o[3] for n, o in zip(c, usable)) for c in choices if sum(c) == most)
        assert sum(r["planned_cost"] or 0 for r in own) == best
        assert sum(r["planned_quantity"] for r in own if r["supplier_key"] is None) == need - most
