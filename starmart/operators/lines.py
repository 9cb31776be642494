"""Line-level models: revenue per line and the line fact with its order header.

Both are narrow transformations except the header lookup, a left equi-join on
``order_key`` that keeps every line: a line whose key matches no header (or is NULL)
appears once with NULL header columns, and a header stored k times repeats its lines k
times. Nothing is deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import gross_revenue, net_revenue

LINE_REVENUE_COLUMNS = (
    "order_key",
    "line_number",
    "part_key",
    "supplier_key",
    "quantity",
    "extended_price",
    "discount_pct",
    "tax_pct",
    "return_flag",
    "line_status",
    "ship_date",
    "net_revenue",
    "gross_revenue",
)

HEADER_COLUMNS = ("customer_key", "order_date", "order_status", "order_priority")

LINE_FACT_COLUMNS = (
    "order_key",
    "line_number",
    "customer_key",
    "part_key",
    "supplier_key",
    "order_date",
    "order_status",
    "order_priority",
    "quantity",
    "extended_price",
    "discount_pct",
    "tax_pct",
    "return_flag",
    "line_status",
    "ship_date",
    "net_revenue",
    "gross_revenue",
)

AUDIT_COLUMNS = ("created_dttm", "updated_dttm")


def int_lineitem_revenue(stg_lineitems: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each staged line with net (after discount) and gross (after discount and tax) revenue.

    ``keep`` names further columns to carry through unchanged, after the revenue.
    """
    return stg_lineitems.select(
        *LINE_REVENUE_COLUMNS[:-2],
        net_revenue("extended_price", "discount_pct").alias("net_revenue"),
        gross_revenue("extended_price", "discount_pct", "tax_pct").alias("gross_revenue"),
        *keep,
    )


def build_stamp(run_ts: dt.datetime | None = None) -> Column:
    """The build's start time: ``run_ts`` when given, else the query's current timestamp.

    ``current_timestamp()`` is evaluated once per query, so every row of one build
    carries the same value.
    """
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def attach_headers(lines: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Left-join each line to every header of equal ``order_key`` (line columns win)."""
    headers = stg_orders.select("order_key", *HEADER_COLUMNS)
    return lines.join(headers, on="order_key", how="left")


def int_order_line_items_joined(
    line_revenue: DataFrame, stg_orders: DataFrame, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Each revenue line paired with its order headers, plus the two audit stamps.

    Revenue takes more room than what it is computed from, so it is computed after the join.
    """
    stamp = build_stamp(run_ts)
    paired = attach_headers(line_revenue.drop("net_revenue", "gross_revenue"), stg_orders)
    return int_lineitem_revenue(paired, keep=HEADER_COLUMNS).select(
        *LINE_FACT_COLUMNS,
        stamp.alias("created_dttm"),
        stamp.alias("updated_dttm"),
    )


def fct_order_line_items(joined: DataFrame) -> DataFrame:
    """The stored line fact: the joined lines unchanged."""
    return joined.select(*LINE_FACT_COLUMNS, *AUDIT_COLUMNS)
