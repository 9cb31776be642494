"""Builds: views for the lazy layers, stored marts, tested publishing and deferred rebuilds.

Marts are written one after another in dependency order, and each consumer reads the
mart as stored rather than recomputing it (the line fact feeds the order fact, which feeds
the sales report). Only the requested namespace is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import checks, cleaning
from starmart.plans import views
from starmart.plans.models import ALL_MODELS, MART_MODELS, MODEL_INPUTS, SalesModels, in_order
from starmart.plans.publish import Namespace, row_counts
from starmart.sources.raw import RawSources

STAMP_COLUMNS = ("created_dttm", "updated_dttm")


def build_start() -> dt.datetime:
    """The build's start time, stamped on every line-fact row of the build."""
    return dt.datetime.now(dt.timezone.utc)


def sink_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register each staging and intermediate model as a temporary view (no rows stored).

    The views are SQL text over the raw files, so each read sees the raw tables as they
    are then. Returns one row per view: its name and the number of rows it returns.
    """
    names = views.register_views(spark, source_dir)
    frames = [spark.table(n).agg(F.lit(n).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sink_table(ns: Namespace, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as ``ns.name``, fully replacing an earlier table, and read it back."""
    return ns.publish(name, df)


def _mart_order(marts: Iterable[str]) -> list[str]:
    wanted = set(marts)
    return [m for m in MART_MODELS if m in wanted]


def write_marts(models: SalesModels, ns: Namespace, marts: Sequence[str] = MART_MODELS) -> None:
    """Write ``marts`` into ``ns`` in dependency order; consumers read stored upstream marts."""
    for mart in _mart_order(marts):
        models.provide(mart, ns.publish(mart, models[mart]))


def build_marts(spark: SparkSession, source_dir: str, namespace: str) -> DataFrame:
    """Expose the lazy layers as views, write the eight marts and count their stored rows."""
    ns = Namespace(spark, namespace).ensure()
    models = SalesModels(RawSources(spark, source_dir), run_ts=build_start(), fold_line_fact=False)
    views.register_views(spark, source_dir)
    write_marts(models, ns)
    return row_counts(ns, MART_MODELS)


def publish_namespace(spark: SparkSession, source_dir: str, namespace: str) -> DataFrame:
    """Build the eight marts into ``namespace`` (created if absent), each replaced in place.

    Returns namespace, mart and stored row count per mart.
    """
    ns = Namespace(spark, namespace).ensure()
    models = SalesModels(RawSources(spark, source_dir), run_ts=build_start(), fold_line_fact=False)
    write_marts(models, ns)
    return row_counts(ns, MART_MODELS).select(F.lit(namespace).alias("namespace"), "mart", "row_count")


def _upstream_closure(model: str) -> set[str]:
    seen: set[str] = set()
    todo = [model]
    while todo:
        m = todo.pop()
        for parent in MODEL_INPUTS[m]:
            if parent not in seen:
                seen.add(parent)
                todo.append(parent)
    return seen


def _stage_marts(models: SalesModels, ns: Namespace, marts: Sequence[str]) -> dict[str, str]:
    """Write ``marts`` to their unpublished slots, each read by the next ones; return the slots."""
    staged: dict[str, str] = {}
    for mart in marts:
        staged[mart] = ns.stage(mart, models[mart])
        models.provide(mart, ns.table(staged[mart]))
    return staged


def _publish_passing(ns: Namespace, staged: dict[str, str], failed: set[str]) -> list[str]:
    """Publish the staged marts that neither failed nor read a failed model; return their names."""
    passing = [mart for mart in staged if mart not in failed and not _upstream_closure(mart) & failed]
    for mart in passing:
        ns.point(mart, staged[mart])
    return passing


def _checked_marts(models: SalesModels, ns: Namespace) -> DataFrame:
    """Write all marts, test them, publish those that pass; return the test results."""
    staged = _stage_marts(models, ns, MART_MODELS)
    tests = checks.run_data_tests(models.__getitem__)
    # One row per declared test (31): computed once, then used both to gate publishing
    # and as the result, so the result describes exactly the data that was gated.
    outcome = tests.collect()
    _publish_passing(ns, staged, {r["model"] for r in outcome if r["failures"] > 0})
    return models.spark.createDataFrame(outcome, tests.schema)


def build_checked(spark: SparkSession, source_dir: str, namespace: str) -> DataFrame:
    """Build all marts, run the declared data tests on the new data, publish passing marts.

    Every mart is first written to its unpublished slot and the tests run on those rows.
    A mart is published only if its own tests and those of every model upstream of it
    pass; other marts keep their last published version. Returns the test results.
    """
    models = SalesModels(RawSources(spark, source_dir), run_ts=build_start(), fold_line_fact=False)
    return _checked_marts(models, Namespace(spark, namespace).ensure())


def run_data_tests(spark: SparkSession, source_dir: str, namespace: str) -> DataFrame:
    """The declared data tests over a namespace's stored marts; lazy layers from the sources."""
    ns = Namespace(spark, namespace)
    overrides = {m: ns.table(m) for m in MART_MODELS}
    models = SalesModels(RawSources(spark, source_dir), overrides=overrides)
    return checks.run_data_tests(models.__getitem__)


class _CurrentSources(RawSources):
    """The raw extract with some tables replaced."""

    def __init__(self, sources: RawSources, current: dict[str, DataFrame]):
        super().__init__(sources.spark, sources.base, sources.layout)
        self.current = current

    def table(self, name: str) -> DataFrame:
        return self.current[name] if name in self.current else super().table(name)


class DataTestError(RuntimeError):
    """Marts that must pass their tests don't."""


def clean_build(spark: SparkSession, source_dir: str, namespace: str) -> DataFrame:
    """Build the marts from one current row per key, set all other rows aside; return the sales report.

    Each dirty raw table is split once (see ``starmart.operators.cleaning``). Its rows are stored
    in ``split_<table>`` with a ``reason`` and their ``copies``; the view ``quarantined_<table>``
    shows those that were set aside, and ``quarantine`` counts them per table and reason. The
    marts replace earlier ones if all data tests pass, and the results are in ``data_tests``; else
    ``DataTestError`` names the failures.
    """
    ns, sources = Namespace(spark, namespace).ensure(), RawSources(spark, source_dir)
    current, counts = {}, []
    for name, rule in cleaning.RULES.items():
        stored = ns.publish(f"split_{name}", cleaning.split_current(sources.table(name), rule))
        ns.point(f"quarantined_{name}", ns.live_slot(f"split_{name}"), where=f"reason <> '{cleaning.CURRENT}'")
        current[name] = stored.where(F.col("reason") == cleaning.CURRENT).drop("reason", "copies")
        aside = stored.where(F.col("reason") != cleaning.CURRENT).groupBy("reason").agg(F.sum("copies").alias("row_count"))
        counts.append(aside.select(F.lit(name).alias("table_name"), "reason", "row_count"))
    ns.publish("quarantine", reduce(DataFrame.unionByName, counts))
    models = SalesModels(_CurrentSources(sources, current), run_ts=build_start(), fold_line_fact=False)
    tests = ns.publish("data_tests", _checked_marts(models, ns))
    failing = [f"{r['test']} of {r['model']}.{r['column_name']}" for r in tests.where("failures > 0").collect()]
    if failing:
        raise DataTestError("after cleaning, these tests still fail: " + ", ".join(failing))
    report = "mart_sales_by_nation_quarter"
    return in_order(report, ns.table(report))


class MissingMartError(LookupError):
    """A mart a deferred rebuild must read is absent from the base namespace."""


def _base_marts(base: Namespace, rebuilt: Sequence[str]) -> dict[str, DataFrame]:
    """The marts of ``base`` that ``rebuilt`` ones read and that aren't rebuilt themselves."""
    needed = {m for mart in rebuilt for m in _upstream_closure(mart) if m in MART_MODELS and m not in rebuilt}
    missing = sorted(m for m in needed if not base.has(m))
    if missing:
        raise MissingMartError(f"base namespace {base.name!r} lacks {', '.join(missing)}")
    return {m: base.table(m) for m in needed}


def deferred_rebuild(
    spark: SparkSession,
    source_dir: str,
    base: str,
    target: str,
    rebuild: Sequence[str] = ("fct_orders", "mart_sales_by_nation_quarter"),
) -> dict[str, DataFrame]:
    """Rebuild only ``rebuild`` into ``target``; read every other upstream mart from ``base``.

    Staging models come from the raw sources. Nothing is written if a needed base mart is
    missing. Returns the rebuilt marts as stored in the target.
    """
    order = _mart_order(rebuild)
    overrides = _base_marts(Namespace(spark, base), order)
    models = SalesModels(RawSources(spark, source_dir), run_ts=build_start(), overrides=overrides)
    target_ns = Namespace(spark, target).ensure()
    out: dict[str, DataFrame] = {}
    for mart in order:
        stored = target_ns.publish(mart, models[mart])
        models.provide(mart, stored)
        out[mart] = in_order(mart, stored)
    return out


def change_build(spark: SparkSession, source_dir: str, base: str, target: str, changed: Sequence[str]) -> DataFrame:
    """Rebuild changed models and all that read them, test them, and publish what passes.

    Other marts are read from the namespace ``base``, which stays as it is; if there is no such
    namespace, everything is rebuilt. A rebuilt mart is published to ``target`` if its tests and
    those of every rebuilt model that it reads pass; otherwise the target keeps its last version.

    Returns one row per rebuilt mart: ``mart``, ``row_count``, ``failures`` of its own tests
    and whether it was ``published``.
    """
    if base == target:
        raise ValueError("the target must be another namespace than the base")
    base_ns, selected = Namespace(spark, base), set(ALL_MODELS)
    if base_ns.exists():
        selected = {model for model in ALL_MODELS if ({model} | _upstream_closure(model)) & set(changed)}
    marts = _mart_order(selected)
    overrides = _base_marts(base_ns, marts)
    models = SalesModels(RawSources(spark, source_dir), run_ts=build_start(), overrides=overrides, fold_line_fact=False)
    ns = Namespace(spark, target).ensure()
    staged = _stage_marts(models, ns, marts)
    tests = [test for test in checks.DATA_TESTS if test[0] in selected]
    failures = dict.fromkeys(selected, 0)
    for row in checks.run_data_tests(models.__getitem__, tests).collect() if tests else []:
        failures[row["model"]] += row["failures"]
    published = _publish_passing(ns, staged, {model for model, count in failures.items() if count})
    rows = [(mart, ns.table(staged[mart]).count(), failures[mart], mart in published) for mart in marts]
    return spark.createDataFrame(rows, "mart string, row_count bigint, failures bigint, published boolean")


def _difference_counts(a: DataFrame, b: DataFrame, mart: str) -> DataFrame:
    """Rows of ``a`` and of ``b`` left after pairing equal rows one to one (NULL = NULL).

    Rows are paired by 128 bits of their values, so that wide marts needn't be shuffled whole.
    """
    cols = [c for c in a.columns if c not in STAMP_COLUMNS]
    tagged = a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    # Hashes pass over nulls, so which values are null is hashed too.
    values = [F.col(c) for c in cols] + [F.isnull(c) for c in cols]
    hashed = tagged.select(F.xxhash64(*values).alias("__row"), F.xxhash64(F.lit(1), *values).alias("__same"), "__a", "__b")
    per_row = hashed.groupBy("__row", "__same").agg(F.sum("__a").alias("na"), F.sum("__b").alias("nb"))
    return per_row.agg(
        F.lit(mart).alias("mart"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_b"),
    )


def compare_namespaces(spark: SparkSession, a: str, b: str, marts: Sequence[str] = MART_MODELS) -> DataFrame:
    """Per mart: rows found only in namespace ``a`` and only in ``b``, as multisets."""
    ns_a, ns_b = Namespace(spark, a), Namespace(spark, b)
    missing = [f"{n.name}.{m}" for n in (ns_a, ns_b) for m in marts if not n.has(m)]
    if missing:
        raise MissingMartError("missing marts: " + ", ".join(missing))
    frames = [_difference_counts(ns_a.table(m), ns_b.table(m), m) for m in marts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
