"""Data checks as Spark aggregations: each returns violations or counts as a DataFrame.

Checks never collect violating rows to the driver. Counting checks that span several
models build one small aggregate per model and combine them with ``unionByName`` followed
by a grouped sum, never with a cross join. Every count is 0, never NULL, on empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import ORDER_NET_TYPE, REPORT_NET_TYPE, quarter_start

# The declared data tests: (model, column, tests) — 11 columns with both tests and
# 9 with not_null only, 31 tests in all.
DATA_TESTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_customers", "customer_key", ("not_null", "unique")),
    ("stg_orders", "order_key", ("not_null", "unique")),
    ("stg_lineitems", "order_key", ("not_null",)),
    ("stg_nations", "nation_key", ("not_null", "unique")),
    ("stg_regions", "region_key", ("not_null", "unique")),
    ("stg_suppliers", "supplier_key", ("not_null", "unique")),
    ("stg_parts", "part_key", ("not_null", "unique")),
    ("int_lineitem_revenue", "order_key", ("not_null",)),
    ("int_lineitem_revenue", "line_number", ("not_null",)),
    ("int_order_line_items_joined", "order_key", ("not_null",)),
    ("int_order_line_items_joined", "line_number", ("not_null",)),
    ("int_partsupp_enriched", "part_key", ("not_null",)),
    ("int_partsupp_enriched", "supplier_key", ("not_null",)),
    ("dim_nations", "nation_key", ("not_null", "unique")),
    ("dim_customers", "customer_key", ("not_null", "unique")),
    ("dim_suppliers", "supplier_key", ("not_null", "unique")),
    ("dim_parts", "part_key", ("not_null", "unique")),
    ("fct_order_line_items", "order_key", ("not_null",)),
    ("fct_order_line_items", "line_number", ("not_null",)),
    ("fct_orders", "order_key", ("not_null", "unique")),
)

# Documented foreign-key links: name -> (child model, child column, parent model, parent column).
LINKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("lines_orders", "stg_lineitems", "order_key", "stg_orders", "order_key"),
    ("lines_parts", "stg_lineitems", "part_key", "stg_parts", "part_key"),
    ("lines_suppliers", "stg_lineitems", "supplier_key", "stg_suppliers", "supplier_key"),
    ("orders_customers", "stg_orders", "customer_key", "stg_customers", "customer_key"),
    ("customers_nations", "stg_customers", "nation_key", "stg_nations", "nation_key"),
    ("suppliers_nations", "stg_suppliers", "nation_key", "stg_nations", "nation_key"),
    ("nations_regions", "stg_nations", "region_key", "stg_regions", "region_key"),
    ("offers_parts", "stg_partsupps", "part_key", "stg_parts", "part_key"),
    ("offers_suppliers", "stg_partsupps", "supplier_key", "stg_suppliers", "supplier_key"),
)

# The documented grain (key columns) of every model.
GRAINS: dict[str, tuple[str, ...]] = {
    "stg_customers": ("customer_key",),
    "stg_orders": ("order_key",),
    "stg_lineitems": ("order_key", "line_number"),
    "stg_nations": ("nation_key",),
    "stg_regions": ("region_key",),
    "stg_suppliers": ("supplier_key",),
    "stg_parts": ("part_key",),
    "stg_partsupps": ("part_key", "supplier_key"),
    "int_lineitem_revenue": ("order_key", "line_number"),
    "int_order_line_items_joined": ("order_key", "line_number"),
    "int_partsupp_enriched": ("part_key", "supplier_key"),
    "dim_nations": ("nation_key",),
    "dim_customers": ("customer_key",),
    "dim_suppliers": ("supplier_key",),
    "dim_parts": ("part_key",),
    "fct_order_line_items": ("order_key", "line_number"),
    "fct_orders": ("order_key",),
    "mart_sales_by_nation_quarter": ("nation_name", "region_name", "order_quarter"),
    "mart_part_supply_by_nation": ("part_key", "nation_name", "region_name"),
}

# Join models and the input whose every row they keep.
ROW_PARITY: tuple[tuple[str, str], ...] = (
    ("int_order_line_items_joined", "stg_lineitems"),
    ("int_partsupp_enriched", "stg_partsupps"),
    ("dim_nations", "stg_nations"),
    ("dim_customers", "stg_customers"),
    ("dim_suppliers", "stg_suppliers"),
    ("fct_orders", "stg_orders"),
)

Models = Mapping[str, DataFrame] | Callable[[str], DataFrame]


def _get(models: Models, name: str) -> DataFrame:
    return models(name) if callable(models) else models[name]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, as often as it occurs, all columns unchanged."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by two or more rows, with its row count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key combination (NULL a value) held by two or more rows, with its row count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the number of child rows.

    Both sides are reduced to distinct keys (with map-side combining) before the anti
    join, so a hot key costs one row per task.
    """
    counts = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("child_key")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(pk).alias("child_key")).where(F.col("child_key").isNotNull()).distinct()
    return counts.join(parents, on="child_key", how="left_anti")


def check_relationships(models: Models, links: Sequence[tuple[str, str, str, str, str]] = LINKS) -> DataFrame:
    """Orphan foreign keys across the documented links: link, child_key, child_rows."""
    return _union(
        orphan_keys(_get(models, child), fk, _get(models, parent), pk).select(
            F.lit(link).alias("link"),
            F.col("child_key").cast("bigint").alias("child_key"),
            "child_rows",
        )
        for link, child, fk, parent, pk in links
    )


def grain_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: key combinations held by 2+ rows, and rows beyond one per combination."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        _count_where(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def grain_report(models: Models, grains: Mapping[str, Sequence[str]] = GRAINS) -> DataFrame:
    """Per model: its grain, the repeated key combinations and the extra rows they hold."""
    return _union(
        grain_counts(_get(models, model), keys).select(
            F.lit(model).alias("model"), F.lit(",".join(keys)).alias("grain"), "repeated_keys", "extra_rows"
        )
        for model, keys in grains.items()
    )


def _row_count(df: DataFrame, model: str, side: str) -> DataFrame:
    n = F.count(F.lit(1))
    zero = F.lit(0).cast("bigint")
    return df.agg(
        F.lit(model).alias("model"),
        (n if side == "input" else zero).alias("input_rows"),
        (n if side == "output" else zero).alias("output_rows"),
    )


def check_row_parity(models: Models, pairs: Sequence[tuple[str, str]] = ROW_PARITY) -> DataFrame:
    """Per join model: rows of its driving input and of the model itself."""
    counts = _union(
        frame
        for model, source in pairs
        for frame in (_row_count(_get(models, source), model, "input"), _row_count(_get(models, model), model, "output"))
    )
    return counts.groupBy("model").agg(
        F.sum("input_rows").cast("bigint").alias("input_rows"),
        F.sum("output_rows").cast("bigint").alias("output_rows"),
    )


def check_order_rollup(stored_orders: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Stored orders whose net revenue differs (NULL-safe) from the sum of their lines, and
    line totals whose key is NULL or matches no stored order."""
    totals = stored_lines.groupBy("order_key").agg(
        F.sum("net_revenue").cast(ORDER_NET_TYPE).alias("line_net_revenue")
    )
    stored = stored_orders.select("order_key", F.col("net_revenue").cast(ORDER_NET_TYPE).alias("stored_net_revenue"))
    differing = (
        stored.where(F.col("order_key").isNotNull())
        .join(totals, on="order_key", how="left")
        .where(~F.col("stored_net_revenue").eqNullSafe(F.col("line_net_revenue")))
        .select("order_key", "stored_net_revenue", "line_net_revenue")
    )
    stored_keys = stored.select("order_key").where(F.col("order_key").isNotNull()).distinct()
    unmatched = totals.join(stored_keys, on="order_key", how="left_anti").select(
        "order_key", F.lit(None).cast(ORDER_NET_TYPE).alias("stored_net_revenue"), "line_net_revenue"
    )
    return differing.unionByName(unmatched)


def check_report_rollup(stored_orders: DataFrame, stored_report: DataFrame) -> DataFrame:
    """Quarters whose order count or net revenue in the report differs from the order fact."""
    fact = stored_orders.groupBy(quarter_start("order_date").alias("fq")).agg(
        F.countDistinct("order_key").alias("fact_order_count"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("fact_net_revenue"),
    )
    report = stored_report.groupBy(F.col("order_quarter").alias("rq")).agg(
        F.sum("order_count").cast("bigint").alias("report_order_count"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("report_net_revenue"),
    )
    both = fact.join(report, F.col("fq").eqNullSafe(F.col("rq")), "full")
    differs = ~F.col("fact_order_count").eqNullSafe(F.col("report_order_count")) | ~F.col(
        "fact_net_revenue"
    ).eqNullSafe(F.col("report_net_revenue"))
    return both.where(differs).select(
        F.coalesce("fq", "rq").alias("order_quarter"),
        "fact_order_count",
        "report_order_count",
        "fact_net_revenue",
        "report_net_revenue",
    )


def _failures(counts: DataFrame, model: str, tests: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per test of a model from one row of counts, whose columns are numbered like ``tests``."""
    rows = [
        F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("failures"))
        for i, (test, column) in enumerate(tests)
    ]
    return counts.select(F.lit(model).alias("model"), F.inline(F.array(*rows)))


def _model_tests(df: DataFrame, model: str, columns: Mapping[str, Sequence[str]]) -> list[DataFrame]:
    """The tests of one model: a pass for each unique column, one for the NULLs of all others."""
    frames = []
    others = [column for column, kinds in columns.items() if "unique" not in kinds]
    if others:
        nulls = df.agg(*[_count_where(F.col(column).isNull()).alias(f"n{i}") for i, column in enumerate(others)])
        frames.append(_failures(nulls, model, [("not_null", column) for column in others]))
    for column in columns.keys() - set(others):
        per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        counts = {
            "not_null": F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)),
            "unique": _count_where(F.col(column).isNotNull() & (F.col("n") > 1)),
        }
        kinds = columns[column]
        frames.append(
            _failures(per_value.agg(*[counts[k].alias(f"n{i}") for i, k in enumerate(kinds)]), model, [(k, column) for k in kinds])
        )
    return frames


def run_data_tests(models: Models, tests: Sequence[tuple[str, str, tuple[str, ...]]] = DATA_TESTS) -> DataFrame:
    """The declared not_null and unique tests: model, test, column_name, failures (0 = pass)."""
    columns: dict[str, dict[str, tuple[str, ...]]] = {}
    for model, column, kinds in tests:
        columns.setdefault(model, {})[column] = kinds
    return _union(frame for model, own in columns.items() for frame in _model_tests(_get(models, model), model, own))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: total rows and NULL rows, one aggregation pass per table."""
    frames = []
    for table, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("__total"),
            *[_count_where(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
        )
        stacked = counts.select(
            F.col("__total").alias("total_rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_rows"))
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("c"),
        )
        frames.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.col("total_rows").cast("bigint").alias("total_rows"),
                F.col("c.null_rows").cast("bigint").alias("null_rows"),
            )
        )
    return _union(frames)


def revenue_reconciliation(models: Models) -> DataFrame:
    """One row of net revenue totals: lines, line fact, order fact, sales report, and the
    lines whose order key is NULL or matches no order header."""
    lines = _get(models, "int_lineitem_revenue")
    header_keys = (
        _get(models, "stg_orders").select("order_key").where(F.col("order_key").isNotNull()).distinct()
    )
    orphans = lines.join(header_keys, on="order_key", how="left_anti")
    parts = {
        "line_net": lines,
        "fact_line_net": _get(models, "fct_order_line_items"),
        "order_net": _get(models, "fct_orders"),
        "report_net": _get(models, "mart_sales_by_nation_quarter"),
        "orphan_line_net": orphans,
    }
    sums = _union(
        df.agg(F.lit(name).alias("metric"), F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("value"))
        for name, df in parts.items()
    )
    return sums.agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in parts]
    )
