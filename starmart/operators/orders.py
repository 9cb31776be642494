"""The order fact: every order header with totals rolled up from its lines.

Two plans give the same rows:

* ``fct_orders`` rolls up a line fact (lines already paired with headers), then joins the
  totals back to every header. This is the model's definition and is used when the line
  fact is stored, e.g. by a deferred rebuild.
* ``fct_orders_from_lines`` never materialises the line-header pairs. It rolls lines up
  per ``order_key`` first (a partial, map-side aggregation, so a hot key costs one row per
  task), counts header copies per key the same way, and scales the totals by that count:
  a header stored k times sees its lines k times in the line fact, so each copy carries
  k-fold totals. Only aggregates and the headers are shuffled, never the line rows.

In both, a header with no lines or with a NULL key gets NULL measures, never 0, and lines
whose key matches no header reach no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import GROSS_REVENUE_TYPE, ORDER_NET_TYPE, QUANTITY_SUM_TYPE

ORDER_FACT_COLUMNS = (
    "order_key",
    "customer_key",
    "order_date",
    "order_status",
    "order_priority",
    "clerk_name",
    "total_price",
    "line_item_count",
    "total_quantity",
    "net_revenue",
    "gross_revenue",
)

_HEADER = ORDER_FACT_COLUMNS[:7]


def line_totals(line_fact: DataFrame) -> DataFrame:
    """Per ``order_key`` of the lines: row count and sums of quantity, net and gross revenue."""
    return line_fact.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("quantity").cast(QUANTITY_SUM_TYPE).alias("total_quantity"),
        F.sum("net_revenue").cast(ORDER_NET_TYPE).alias("net_revenue"),
        F.sum("gross_revenue").cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
    )


def fct_orders(stg_orders: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Order fact over a line fact: headers left-joined to the per-key line totals."""
    totals = line_totals(line_fact.where(F.col("order_key").isNotNull()))
    return stg_orders.select(*_HEADER).join(totals, on="order_key", how="left").select(*ORDER_FACT_COLUMNS)


def fct_orders_from_totals(
    stg_orders: DataFrame, totals: DataFrame, all_headers: DataFrame | None = None
) -> DataFrame:
    """Order fact from per-key line totals (as ``line_totals`` returns them) and headers.

    Header copies are counted per key with a map-side combined count over ``all_headers``
    (by default the headers themselves; pass every stored header when ``stg_orders`` is a
    subset), the totals are scaled by that count, and the result is left-joined to every
    header of ``stg_orders``.
    """
    keyed = F.col("order_key").isNotNull()
    counted = stg_orders if all_headers is None else all_headers
    copies = counted.where(keyed).groupBy("order_key").agg(F.count(F.lit(1)).alias("copies"))
    k = F.col("copies")
    scaled = totals.where(keyed).join(copies, on="order_key", how="inner").select(
        "order_key",
        (F.col("line_item_count") * k).alias("line_item_count"),
        (F.col("total_quantity") * k).cast(QUANTITY_SUM_TYPE).alias("total_quantity"),
        (F.col("net_revenue") * k).cast(ORDER_NET_TYPE).alias("net_revenue"),
        (F.col("gross_revenue") * k).cast(GROSS_REVENUE_TYPE).alias("gross_revenue"),
    )
    return stg_orders.select(*_HEADER).join(scaled, on="order_key", how="left").select(*ORDER_FACT_COLUMNS)


def fct_orders_from_lines(stg_orders: DataFrame, line_revenue: DataFrame) -> DataFrame:
    """Order fact straight from revenue lines, aggregating before any join (see module doc)."""
    return fct_orders_from_totals(stg_orders, line_totals(line_revenue.where(F.col("order_key").isNotNull())))
