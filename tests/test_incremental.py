"""Incremental runs: two runs split at a load-time mark equal one run over all rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmart.operators import dims, versions
from starmart.operators.dims import DIM_CUSTOMER_COLUMNS
from starmart.plans import incremental
from starmart.plans.models import SalesModels
from starmart.sources.raw import RawSources
from starmart.sources.schemas import SOURCE_NAMES
from tests.fixtures import edge_tables, write_tables

LOAD_COLUMNS = {"raw_customer": "c_loaded_at", "raw_orders": "o_loaded_at", "raw_lineitem": "l_loaded_at"}


def _ns(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def split(odd):
    """A copy of the odd tables holding only rows loaded up to the median line load time."""
    lines = pq.read_table(os.path.join(odd, "raw_lineitem.parquet"))
    mark = pc.approximate_median(pc.cast(lines["l_loaded_at"], "int64")).as_py()
    cutoff = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mark)
    early = tempfile.mkdtemp(prefix="starmart-early-")
    for name in SOURCE_NAMES:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        if name in LOAD_COLUMNS:
            table = table.filter(pc.less_equal(table[LOAD_COLUMNS[name]], cutoff))
        pq.write_table(table, os.path.join(early, f"{name}.parquet"))
    return early, cutoff


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_split_is_real(spark, odd, split):
    early, _ = split
    n_early = RawSources(spark, early).table("raw_lineitem").count()
    n_all = RawSources(spark, odd).table("raw_lineitem").count()
    assert 0 < n_early < n_all


def _partition_files(spark, qualified: str) -> dict[str, set[str]]:
    location = next(
        r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect() if r[0] == "Location"
    ).removeprefix("file:")
    return {os.path.relpath(path, location): set(files) for path, _, files in os.walk(location) if "slot=" in path}


def test_merge_order_facts_equals_full_build(spark, odd, split):
    early, _ = split
    ns = _ns("merge")
    incremental.merge_order_facts(spark, early, ns)
    store = f"{ns}.fct_orders_incremental__store"
    before = _partition_files(spark, store)
    merged = incremental.merge_order_facts(spark, odd, ns)
    after = _partition_files(spark, store)
    # Quarters are written beside their last version, and only those with a changed order.
    assert all(after[part] == files for part, files in before.items())
    written = {part.split("/")[0] for part in after.keys() - before.keys()}
    assert written and len(written) < len({part.split("/")[0] for part in after})
    _same(merged, SalesModels.from_path(spark, odd).fct_orders)
    rerun = incremental.merge_order_facts(spark, odd, ns)
    _same(rerun, SalesModels.from_path(spark, odd).fct_orders)


def test_upsert_customer_dimension_equals_dimension_of_current_versions(spark, odd, split):
    early, _ = split
    ns = _ns("upsert")
    incremental.upsert_customer_dimension(spark, early, ns)
    merged = incremental.upsert_customer_dimension(spark, odd, ns)
    models = SalesModels.from_path(spark, odd)
    current = versions.current_customers(models.sources.table("raw_customer"))
    expected = dims.dim_customers(current, models.dim_nations).select(*DIM_CUSTOMER_COLUMNS)
    _same(merged, expected)
    assert merged.groupBy("customer_key").count().where("count > 1").count() == 0


def test_incremental_line_fact_appends_each_line_once(spark, odd, split):
    early, cutoff = split
    ns = _ns("append")
    first = incremental.incremental_line_fact(spark, early, ns)
    second = incremental.incremental_line_fact(spark, odd, ns)
    third = incremental.incremental_line_fact(spark, odd, ns)
    before, after = RawSources(spark, early), RawSources(spark, odd)
    # The first run pairs the early lines with the headers stored then.
    _same(first, incremental.lines_loaded_after(before.table("raw_lineitem"), before.table("raw_orders"), None))
    # The second run appends only later lines, paired with every header stored now.
    late = incremental.lines_loaded_after(after.table("raw_lineitem"), after.table("raw_orders"), None)
    mark = cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")
    _same(second, late.where(f"loaded_at > timestamp'{mark}'"))
    assert third.count() == 0
    stored = incremental.Namespace(spark, ns).table("fct_order_line_items_appended")
    assert stored.count() == first.count() + second.count()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (incremental.merge_order_facts, "fct_orders_incremental"),
        (incremental.incremental_line_fact, "fct_order_line_items_appended"),
        (incremental.upsert_customer_dimension, "dim_customers_current"),
    ],
)
def test_stopped_runs_show_nothing_and_can_be_repeated(spark, odd, split, monkeypatch, job, table):
    early, _ = split
    whole, stopped = _ns("whole"), _ns("stopped")
    point = incremental.Namespace.point

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped after the write, before publishing")

    for folder in (early, odd):
        job(spark, folder, whole)
        before = spark.table(f"{stopped}.{table}").count() if folder == odd else None
        monkeypatch.setattr(incremental.Namespace, "point", stop)
        with pytest.raises(RuntimeError):
            job(spark, folder, stopped)
        if before is not None:
            assert spark.table(f"{stopped}.{table}").count() == before
        monkeypatch.setattr(incremental.Namespace, "point", point)
        job(spark, folder, stopped)
        _same(spark.table(f"{stopped}.{table}"), spark.table(f"{whole}.{table}"))


def test_first_run_passes_a_folder_left_by_a_stopped_write(spark, odd):
    name = _ns("left")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    os.makedirs(os.path.join(warehouse, f"{name}.db", "fct_orders_incremental__store", "_temporary"))
    _same(incremental.merge_order_facts(spark, odd, name), SalesModels.from_path(spark, odd).fct_orders)


def test_an_order_that_leaves_its_quarter_is_moved(spark):
    tables = edge_tables()
    folder, ns = write_tables(tables), _ns("moved")
    incremental.merge_order_facts(spark, folder, ns)
    # The only order of the last quarter is restated with a date in another one.
    tables["raw_orders"] = [o for o in tables["raw_orders"] if o["o_orderkey"] != 106]
    tables["raw_orders"].append({"o_orderkey": 106, "o_custkey": 5, "o_orderdate": "2024-01-05", "o_loaded_at": "2024-03-01T00:00:00"})
    moved = incremental.merge_order_facts(spark, write_tables(tables), ns)
    assert [str(r[0]) for r in moved.where("order_key = 106").select("order_date").collect()] == ["2024-01-05"]
    assert moved.count() == 7
