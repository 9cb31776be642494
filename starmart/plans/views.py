"""Named views over the raw sources that store no rows and re-read their inputs on every read.

Each view is registered from SQL text (not from a DataFrame), so Spark resolves it again
whenever it is read: files added to or replacing a raw table are seen by the next read,
with no rebuild. The raw tables are exposed as ``raw_*`` views (the validated, typed scan),
the staging models over them, and the three intermediate models over staging.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.functions.measures import gross_revenue_sql, net_revenue_sql
from starmart.operators.lines import HEADER_COLUMNS, LINE_FACT_COLUMNS, LINE_REVENUE_COLUMNS
from starmart.operators.staging import STAGED_COLUMNS, STAGING_SOURCE
from starmart.operators.supply import ENRICHED_OFFER_COLUMNS
from starmart.sources.raw import RawSources, validate_schema
from starmart.sources.schemas import SOURCE_NAMES

VIEW_NAMES = (*STAGED_COLUMNS, "int_lineitem_revenue", "int_order_line_items_joined", "int_partsupp_enriched")


def _path_literal(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def view_statements(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """The SELECT text of every view, by name, in dependency order."""
    sources = RawSources(spark, source_dir)
    text: dict[str, str] = {}
    for name in SOURCE_NAMES:
        path = sources.path(name)
        projection = validate_schema(name, spark.read.parquet(path).schema)
        text[name] = f"SELECT {', '.join(projection)} FROM parquet.{_path_literal(path)}"
    for model, pairs in STAGED_COLUMNS.items():
        cols = ", ".join(f"`{src}` AS `{dst}`" for src, dst in pairs)
        text[model] = f"SELECT {cols} FROM {STAGING_SOURCE[model]}"
    line_cols = ", ".join(LINE_REVENUE_COLUMNS[:-2])
    text["int_lineitem_revenue"] = (
        f"SELECT {line_cols}, {net_revenue_sql('extended_price', 'discount_pct')} AS net_revenue, "
        f"{gross_revenue_sql('extended_price', 'discount_pct', 'tax_pct')} AS gross_revenue FROM stg_lineitems"
    )
    fact_cols = ", ".join(f"o.{c}" if c in HEADER_COLUMNS else f"l.{c}" for c in LINE_FACT_COLUMNS)
    text["int_order_line_items_joined"] = (
        f"SELECT {fact_cols}, current_timestamp() AS created_dttm, current_timestamp() AS updated_dttm "
        "FROM int_lineitem_revenue l LEFT JOIN stg_orders o ON l.order_key = o.order_key"
    )
    offer_side = {"part_key": "ps", "supplier_key": "ps", "available_quantity": "ps", "supply_cost": "ps"}
    part_side = {"part_name": "p", "brand": "p", "part_type": "p"}
    other = {"supplier_name": "s", "nation_name": "n", "region_name": "r"}
    side = {**offer_side, **part_side, **other}
    enriched_cols = ", ".join(f"{side[c]}.{c}" for c in ENRICHED_OFFER_COLUMNS)
    text["int_partsupp_enriched"] = (
        f"SELECT {enriched_cols} FROM stg_partsupps ps "
        "LEFT JOIN stg_parts p ON ps.part_key = p.part_key "
        "LEFT JOIN stg_suppliers s ON ps.supplier_key = s.supplier_key "
        "LEFT JOIN stg_nations n ON s.nation_key = n.nation_key "
        "LEFT JOIN stg_regions r ON n.region_key = r.region_key"
    )
    return text


def register_views(spark: SparkSession, source_dir: str) -> tuple[str, ...]:
    """Register the raw, staging and intermediate views; return the model view names."""
    for name, select in view_statements(spark, source_dir).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {select}")
    return VIEW_NAMES
