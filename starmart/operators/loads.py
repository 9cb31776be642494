"""Load-quality reports: restated order headers and lines that arrive long after shipping.

Both size what incremental runs must revisit: a restated header changes an order that
was already published, and a line loaded late lands in an old quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import REPORT_NET_TYPE, net_revenue, quarter_start
from starmart.operators.versions import ORDER_TIE_BREAK

_VERSION_FIELDS = ("o_orderstatus", "o_totalprice", "o_custkey")


def restated_orders(raw_orders: DataFrame) -> DataFrame:
    """Order keys stored with more than one load time: how many versions, and the first
    and latest status, total and customer.

    The first and latest versions come from ``min`` and ``max`` over a struct led by the
    load time (ties broken as the current-version selection breaks them), one aggregation
    per key that merges map-side.
    """
    version = F.struct(F.col("o_loaded_at"), *[F.col(c) for c in ORDER_TIE_BREAK])
    per_key = (
        raw_orders.where(F.col("o_orderkey").isNotNull())
        .groupBy(F.col("o_orderkey").alias("order_key"))
        .agg(
            F.countDistinct("o_loaded_at").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("latest"),
        )
        .where(F.col("versions") > 1)
    )
    return per_key.select(
        "order_key",
        "versions",
        F.col("first.o_loaded_at").alias("first_loaded_at"),
        F.col("latest.o_loaded_at").alias("latest_loaded_at"),
        F.col("first.o_orderstatus").alias("first_status"),
        F.col("latest.o_orderstatus").alias("latest_status"),
        F.col("first.o_totalprice").alias("first_total_price"),
        F.col("latest.o_totalprice").alias("latest_total_price"),
        F.col("first.o_custkey").alias("first_customer_key"),
        F.col("latest.o_custkey").alias("latest_customer_key"),
    )


def late_loaded_lines_by_quarter(raw_lineitem: DataFrame, late_days: int = 30) -> DataFrame:
    """Per ship quarter (NULL a group): lines, lines loaded more than ``late_days`` days
    after shipping, and the net revenue of all and of late lines. Days begin at midnight UTC."""
    last_day = F.unix_date("l_shipdate").cast("bigint") + late_days
    late = F.coalesce(F.unix_micros("l_loaded_at") > last_day * 86_400_000_000, F.lit(False))
    lines = raw_lineitem.select(
        quarter_start("l_shipdate").alias("ship_quarter"),
        late.alias("late"),
        net_revenue("l_extendedprice", "l_discount").alias("net_revenue"),
    )
    return lines.groupBy("ship_quarter").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_lines"),
        F.sum("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
        F.sum(F.when(F.col("late"), F.col("net_revenue"))).cast(REPORT_NET_TYPE).alias("late_net_revenue"),
    )
