"""Streaming jobs: results equal the batch models, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs as plan_jobs
from starmart.operators import orders, staging
from starmart.plans.models import SalesModels
from starmart.plans.publish import Namespace
from starmart.sources.raw import RawSources
from starmart.streaming import jobs as streams
from starmart.streaming.jobs import SalesReportStream


@pytest.fixture(scope="module")
def arrivals(odd):
    """Two folders of arriving files: the first half of lines and headers, then all of them.

    Rows are split in stored order, so lines can arrive before their headers.
    """
    folder = tempfile.mkdtemp(prefix="starmart-arrivals-")
    halves = {}
    for name in ("raw_lineitem", "raw_orders"):
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        cut = table.num_rows // 2
        halves[name] = (table.slice(0, cut), table.slice(cut))
    for name, (first, _) in halves.items():
        pq.write_table(first, os.path.join(folder, f"{name}-part1.parquet"))

    def add_second_half():
        for name, (_, second) in halves.items():
            pq.write_table(second, os.path.join(folder, f"{name}-part2.parquet"))

    return folder, add_second_half


def _stream(spark, folder, name):
    return streams.source_stream(spark, folder, name, file_pattern=f"{name}-part*.parquet")


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_streams_resume_without_loss_or_repeats(spark, odd, arrivals):
    folder, add_second_half = arrivals
    models = SalesModels.from_path(spark, odd)
    ns = Namespace(spark, f"stream_{uuid.uuid4().hex[:8]}").ensure()
    root = f"{streams.checkpoint_root(spark)}/{ns.name}"
    report = SalesReportStream(ns, models.dim_customers, f"{root}/report")

    def run_all():
        streams.start_line_fact(
            _stream(spark, folder, "raw_lineitem"),
            lambda: models.stg_orders,
            ns,
            "line_fact",
            f"{root}/line_fact",
        ).awaitTermination()
        streams.start_order_totals(
            _stream(spark, folder, "raw_lineitem"), ns, "order_totals", f"{root}/totals"
        ).awaitTermination()
        return report.run_available(_stream(spark, folder, "raw_orders"), _stream(spark, folder, "raw_lineitem"))

    run_all()
    half = streams.stored_line_fact(ns, "line_fact").count()
    add_second_half()
    final_report = run_all()

    line_fact = streams.stored_line_fact(ns, "line_fact")
    assert half < line_fact.count()
    _same(line_fact, models.fct_order_line_items.drop("created_dttm", "updated_dttm"))
    totals = streams.current_totals(ns.table("order_totals"))
    _same(totals, orders.line_totals(models.int_lineitem_revenue))
    _same(final_report, models.mart_sales_by_nation_quarter)


def test_report_stays_exact_when_batches_split_lines_from_headers(spark, odd):
    folder = tempfile.mkdtemp(prefix="starmart-chunks-")
    for name in ("raw_lineitem", "raw_orders"):
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        step = table.num_rows // 4 + 1
        for i in range(4):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-part{i}.parquet"))
    models = SalesModels.from_path(spark, odd)
    ns = Namespace(spark, f"chunks_{uuid.uuid4().hex[:8]}").ensure()
    report = SalesReportStream(ns, models.dim_customers, f"{streams.checkpoint_root(spark)}/{ns.name}/report")

    def one_file_per_batch(name):
        return streams.source_stream(spark, folder, name, file_pattern=f"{name}-part*.parquet", max_files_per_trigger=1)

    final = report.run_available(one_file_per_batch("raw_orders"), one_file_per_batch("raw_lineitem"))
    _same(final, models.mart_sales_by_nation_quarter)
    assert ns.table(SalesReportStream.TOTALS).select("batch_id").distinct().count() >= 4


def test_line_fact_joins_headers_that_land_while_streaming(spark, odd):
    lines_dir = tempfile.mkdtemp(prefix="starmart-lines-")
    headers_dir = tempfile.mkdtemp(prefix="starmart-headers-")
    lines = pq.read_table(os.path.join(odd, "raw_lineitem.parquet"))
    orders_all = pq.read_table(os.path.join(odd, "raw_orders.parquet"))
    half = orders_all.num_rows // 2
    pq.write_table(orders_all.slice(0, half), os.path.join(headers_dir, "raw_orders.parquet"))
    pq.write_table(lines.slice(0, 1000), os.path.join(lines_dir, "raw_lineitem-part1.parquet"))
    ns = Namespace(spark, f"landing_{uuid.uuid4().hex[:8]}").ensure()
    checkpoint = f"{streams.checkpoint_root(spark)}/{ns.name}/line_fact"

    def headers():
        return staging.stg_orders(RawSources(spark, headers_dir).table("raw_orders"))

    def run():
        stream = streams.source_stream(spark, lines_dir, "raw_lineitem", file_pattern="raw_lineitem-part*.parquet")
        streams.start_line_fact(stream, headers, ns, "line_fact", checkpoint).awaitTermination()

    run()
    pq.write_table(orders_all.slice(half), os.path.join(headers_dir, "raw_orders-late.parquet"))
    second_file = os.path.join(lines_dir, "raw_lineitem-part2.parquet")
    pq.write_table(lines.slice(1000), second_file)
    run()
    stored = ns.table("line_fact")
    last = stored.agg(F.max("batch_id")).first()[0]
    second_batch = stored.where(F.col("batch_id") == last).drop("batch_id")
    second_lines = RawSources(spark, lines_dir, layout="raw_lineitem-part2.parquet").table("raw_lineitem")
    _same(second_batch, streams.line_fact_rows(second_lines, headers()))
    assert streams.stored_line_fact(ns, "line_fact").count() >= lines.num_rows


def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path):
    for name in ("raw_orders", "raw_lineitem", "raw_customer", "raw_nation", "raw_region"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert plan_jobs.stream_line_fact(spark, folder).count() == plan_jobs.fct_order_line_items(spark, odd).count()
    assert plan_jobs.stream_order_totals(spark, folder).count() == plan_jobs.stream_order_totals(spark, odd).count() > 0
