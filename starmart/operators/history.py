"""Customers as they were: every version with the period it held for, and the orders placed in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import REPORT_NET_TYPE
from starmart.operators import staging

_DAY = 86_400_000_000


def _utc_day(loaded_at: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    micros = F.unix_micros(loaded_at)
    return ((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int")


def customer_versions(raw_customer: DataFrame) -> DataFrame:
    """One staged row per customer key and load time, with ``valid_from`` and ``valid_to``.

    Copies of a version collapse. The latest version of a customer has no ``valid_to``.
    """
    staged = staging.stage(raw_customer, "stg_customers", {"c_loaded_at": "valid_from"})
    rest = [c for c in staged.columns if c not in ("customer_key", "valid_from")]
    versions = staged.groupBy("customer_key", "valid_from").agg(F.max(F.struct(*rest)).alias("v")).select("customer_key", "valid_from", "v.*")
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("customer_key").orderBy("valid_from")))


def versions_on(versions: DataFrame, days: DataFrame) -> DataFrame:
    """For each row of ``days (customer_key, order_date)``, ``valid_from`` of the version that held then.

    That is the last one loaded on or before that day, or the first if all were loaded later;
    days of unknown customers are left out. Versions and days of a customer merge into one ordered
    stream, along which the last version is carried forward: no version meets a day it doesn't
    belong to. Give distinct days, so that the stream of a customer with very many orders stays short.
    """
    events = versions.select("customer_key", _utc_day("valid_from").alias("day"), "valid_from", F.lit(None).cast("date").alias("order_date"))
    events = events.unionByName(
        days.select("customer_key", F.unix_date("order_date").alias("day"), F.lit(None).cast("timestamp").alias("valid_from"), "order_date")
    )
    customer = Window.partitionBy("customer_key")
    stream = customer.orderBy("day", F.asc_nulls_last("valid_from"))
    carried = F.last("valid_from", ignorenulls=True).over(stream.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = events.withColumn("held", F.coalesce(carried, F.min("valid_from").over(customer)))
    return held.where("order_date IS NOT NULL AND held IS NOT NULL").select("customer_key", "order_date", F.col("held").alias("valid_from"))


def customer_history(raw_customer: DataFrame, dim_nations: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Every version of each customer with its period, geography, and the orders placed in it.

    ``order_count`` counts distinct order keys (0 without any); ``net_revenue`` sums all rows of
    the order fact (NULL without any). Orders without a date or of unknown customers count nowhere.
    Versions are found per customer and day; orders then join on both, so that a busy customer's
    orders spread over as many keys as it has days.
    """
    versions = customer_versions(raw_customer)
    dated = fct_orders.where("order_date IS NOT NULL AND customer_key IS NOT NULL").select("customer_key", "order_date", "order_key", "net_revenue")
    held = versions_on(versions, dated.select("customer_key", "order_date").distinct())
    placed = dated.join(held, ["customer_key", "order_date"]).groupBy("customer_key", "valid_from").agg(
        F.countDistinct("order_key").alias("order_count"), F.sum("net_revenue").alias("net_revenue")
    )
    named = versions.join(dim_nations.select("nation_key", "nation_name", "region_name"), "nation_key", "left")
    return named.join(placed, ["customer_key", "valid_from"], "left").select(
        "customer_key",
        "valid_from",
        "valid_to",
        "customer_name",
        "account_balance",
        "market_segment",
        "nation_name",
        "region_name",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.col("net_revenue").cast(REPORT_NET_TYPE).alias("net_revenue"),
    )
