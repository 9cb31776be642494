"""Every job with a SQL statement returns the same rows as that statement.

Runs on the sf0.01 tables and on the small odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from starmart.operators.sql_spec import available, spec_sql, with_models
from starmart.plans import jobs
from tests.compare import assert_same_rows

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, sql_odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql_odd, spec_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, sf001, sql_sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql_sf001, spec_sql(name))


@pytest.mark.parametrize("name", ["int_order_line_items_joined", "fct_order_line_items"])
def test_line_fact_matches_sql_apart_from_build_stamps(spark, odd, sql_odd, name):
    df = getattr(jobs, name)(spark, odd)
    stamps = df.select("created_dttm", "updated_dttm").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == stamps[0][1]
    assert_same_rows(df.drop("created_dttm", "updated_dttm"), sql_odd, with_models("SELECT * FROM line_fact"))
