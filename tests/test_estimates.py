"""Estimated counts and percentiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.operators import sales
from starmart.plans import jobs
from starmart.plans.models import SalesModels


def test_estimated_sales_counts_within_six_percent(spark, sf001):
    exact = {
        (r["nation_name"], r["region_name"], r["order_quarter"]): r
        for r in jobs.mart_sales_by_nation_quarter(spark, sf001).collect()
    }
    approx = {
        (r["nation_name"], r["region_name"], r["order_quarter"]): r
        for r in jobs.approx_sales_by_nation_quarter(spark, sf001).collect()
    }
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        for col in ("order_count", "customer_count"):
            assert abs(a[col] - e[col]) <= 0.06 * e[col], (key, col, a[col], e[col])
        assert a["net_revenue"] == e["net_revenue"] and a["gross_revenue"] == e["gross_revenue"]


def test_percentiles_are_group_values_near_their_rank(spark, odd):
    models = SalesModels.from_path(spark, odd)
    paired = sales.orders_with_customers(models.fct_orders, models.dim_customers, "nation_name")
    values: dict = {}
    for r in paired.where(F.col("net_revenue").isNotNull()).select("nation_name", "net_revenue").collect():
        values.setdefault(r["nation_name"], []).append(float(r["net_revenue"]))
    got = {r["nation_name"]: r for r in jobs.approx_order_value_percentiles(spark, odd).collect()}
    for nation, row in got.items():
        vals = sorted(values.get(nation, []))
        assert row["orders"] == len(vals)
        if not vals:
            assert row["p50"] is None
            continue
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (nation, col)
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * len(vals)), (nation, col)


def test_heavy_parts_meet_the_share(spark, odd):
    lines = SalesModels.from_path(spark, odd).stg_lineitems
    total = lines.count()
    exact = {r["part_key"]: r["count"] for r in lines.where("part_key is not null").groupBy("part_key").count().collect()}
    got = {r["part_key"]: r["estimated_lines"] for r in jobs.approx_heavy_parts(spark, odd).collect()}
    for part, n in exact.items():
        if n >= 0.01 * total:
            assert part in got
        if n < 0.009 * total:
            assert part not in got
    for part, n in got.items():
        assert abs(n - exact[part]) <= 0.001 * total
