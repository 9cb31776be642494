"""Which suppliers should deliver what is still on order, at the lowest total cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import QUANTITY_SUM_TYPE, REPORT_NET_TYPE


def _before(total: str, window) -> Column:
    """The sum over all earlier rows of a window."""
    earlier = F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(earlier, F.lit(0)).cast(QUANTITY_SUM_TYPE)


def open_needs(stg_lineitems: DataFrame) -> DataFrame:
    """Units still to be delivered per part: the quantities of its open lines, where above 0."""
    wanted = stg_lineitems.where("line_status = 'O' AND part_key IS NOT NULL").groupBy("part_key")
    return wanted.agg(F.sum("quantity").cast(QUANTITY_SUM_TYPE).alias("need")).where("need > 0")


def sourcing_plan(stg_lineitems: DataFrame, stg_partsupps: DataFrame) -> DataFrame:
    """Fill each part's open need from its cheapest offers; return units and cost per supplier.

    An offer is usable with a supplier, a unit cost and units on hand. Offers are taken by rising
    cost, then supplier key, each up to its units. What they can't cover is a row without supplier
    and cost. Repeated offers and lines count each time.

    Units run up in two steps: over the distinct prices of a part, then over the suppliers of a
    price. Prices beyond the need drop out between them, and no step orders all offers of a part
    that very many suppliers sell.
    """
    needs = open_needs(stg_lineitems)
    usable = stg_partsupps.where("supply_cost IS NOT NULL AND available_quantity > 0 AND supplier_key IS NOT NULL")
    offers = usable.groupBy("part_key", "supply_cost", "supplier_key").agg(F.sum(F.col("available_quantity").cast("decimal(20,0)")).alias("units"))
    prices = offers.groupBy("part_key", "supply_cost").agg(F.sum("units").alias("at_price")).join(needs, "part_key")
    by_price = Window.partitionBy("part_key").orderBy("supply_cost")
    taken = prices.withColumn("cheaper", _before("at_price", by_price)).where("cheaper < need").drop("at_price")
    by_supplier = Window.partitionBy("part_key", "supply_cost").orderBy("supplier_key")
    filled = offers.join(taken, ["part_key", "supply_cost"]).withColumn("left", F.col("need") - F.col("cheaper") - _before("units", by_supplier))
    filled = filled.where("left > 0").withColumn("planned", F.least("left", "units").cast(QUANTITY_SUM_TYPE))
    plan = filled.groupBy("part_key", "supplier_key").agg(
        F.sum("planned").cast(QUANTITY_SUM_TYPE).alias("planned_quantity"),
        F.sum(F.col("planned") * F.col("supply_cost")).cast(REPORT_NET_TYPE).alias("planned_cost"),
    )
    covered = prices.groupBy("part_key").agg(F.sum("at_price").alias("covered"))
    short = needs.join(covered, "part_key", "left").withColumn("open", F.col("need") - F.coalesce("covered", F.lit(0))).where("open > 0")
    return plan.unionByName(
        short.select(
            "part_key",
            F.lit(None).cast(stg_partsupps.schema["supplier_key"].dataType).alias("supplier_key"),
            F.col("open").cast(QUANTITY_SUM_TYPE).alias("planned_quantity"),
            F.lit(None).cast(REPORT_NET_TYPE).alias("planned_cost"),
        )
    )
