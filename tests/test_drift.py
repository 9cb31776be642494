"""Gaps between months equal those over all values, and pairs of parts those over all orders."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.operators import baskets
from starmart.plans import jobs
from starmart.sources.raw import RawSources


@pytest.mark.parametrize("column", ["l_extendedprice", "l_discount", "l_shipmode", "l_quantity"])
def test_gaps_are_near_the_exact_ones(spark, odd, column):
    rows = RawSources(spark, odd).table("raw_lineitem").select(F.date_format("l_loaded_at", "yyyy-MM-01"), column).collect()
    months = defaultdict(list)
    for month, value in rows:
        months[month].append(value)
    found = {str(r["load_month"]): r for r in jobs.load_drift(spark, odd).where(F.col("column_name") == column).collect()}
    assert set(found) == set(months)
    before = None
    for month in sorted(months):
        values = sorted(v for v in months[month] if v is not None)
        assert (found[month]["row_count"], found[month]["null_count"]) == (len(months[month]), len(months[month]) - len(values))
        if before and values:
            share = lambda some, value: sum(x <= value for x in some) / len(some)
            gap = max(abs(share(values, v) - share(before, v)) for v in {*values, *before})
            assert abs(found[month]["gap"] - gap) < 0.01
        else:
            assert found[month]["gap"] is None
        before = values or before


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 3)
    orders = {k: {part for part in range(20) if (part * 7 + k) % 3} for k in range(6)} | {9: {1, 2}}
    lines = spark.createDataFrame([(k, part) for k, parts in orders.items() for part in [*parts, *parts]] + [(None, 1)], "order_key long, part_key long")
    found = {(r[0], r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in baskets.parts_bought_together(lines).collect()}
    times = lambda *parts: sum(parts_of.issuperset(parts) for parts_of in orders.values())
    expected = {
        (a, b): (times(a, b), round(times(a, b) / times(a), 9), round(times(a, b) / times(a) / (times(b) / 7), 9))
        for a in range(20) for b in range(20) if a != b and times(a, b) >= 3
    }
    assert found == expected
