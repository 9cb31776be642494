"""Supply branch: offers enriched with part and supplier geography, and supply reports.

The enrichment is a chain of left joins, offer -> part and offer -> supplier -> nation ->
region. The supplier's geography is resolved first, on the small supplier side (the
nation and region joins only reject NULL supplier attributes, so re-associating the left
joins keeps the result), and the two large joins then run on the offer keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ENRICHED_OFFER_COLUMNS = (
    "part_key",
    "supplier_key",
    "available_quantity",
    "supply_cost",
    "part_name",
    "brand",
    "part_type",
    "supplier_name",
    "nation_name",
    "region_name",
)

SUPPLY_MEASURE_COLUMNS = (
    "supplier_count",
    "total_available_quantity",
    "min_supply_cost",
    "avg_supply_cost",
    "max_supply_cost",
)


def supplier_geography(
    stg_suppliers: DataFrame, stg_nations: DataFrame, stg_regions: DataFrame
) -> DataFrame:
    """Each staged supplier row with its nation and region names (staging, not dimensions)."""
    regions = stg_regions.select("region_key", "region_name")
    geo = stg_nations.select("nation_key", "nation_name", "region_key").join(regions, on="region_key", how="left")
    return stg_suppliers.select("supplier_key", "supplier_name", "nation_key").join(
        geo.select("nation_key", "nation_name", "region_name"), on="nation_key", how="left"
    )


def int_partsupp_enriched(
    stg_partsupps: DataFrame,
    stg_parts: DataFrame,
    stg_suppliers: DataFrame,
    stg_nations: DataFrame,
    stg_regions: DataFrame,
) -> DataFrame:
    """Each offer with part attributes and its supplier's name, nation and region.

    Offer keys survive failed lookups; repeated parts or suppliers repeat the offer. Parts are joined
    last, so that reports per part find their rows together.
    """
    offers = stg_partsupps.select("part_key", "supplier_key", "available_quantity", "supply_cost")
    parts = stg_parts.select("part_key", "part_name", "brand", "part_type")
    suppliers = supplier_geography(stg_suppliers, stg_nations, stg_regions).drop("nation_key")
    return (
        offers.join(suppliers, on="supplier_key", how="left")
        .join(parts, on="part_key", how="left")
        .select(*ENRICHED_OFFER_COLUMNS)
    )


def _supply_measures(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.groupBy(*keys).agg(
        F.countDistinct("supplier_key").alias("supplier_count"),
        F.sum("available_quantity").cast("bigint").alias("total_available_quantity"),
        F.min("supply_cost").alias("min_supply_cost"),
        F.avg("supply_cost").cast("decimal(16,6)").alias("avg_supply_cost"),
        F.max("supply_cost").alias("max_supply_cost"),
    )


def mart_part_supply_by_nation(enriched: DataFrame) -> DataFrame:
    """Distinct suppliers, units on hand and lowest / mean / highest offer cost per part
    and supplier nation and region, sorted by part key then nation."""
    keys = ["part_key", "part_name", "brand", "part_type", "nation_name", "region_name"]
    return (
        _supply_measures(enriched, keys)
        .select(*keys, *SUPPLY_MEASURE_COLUMNS)
        .orderBy(F.asc_nulls_last("part_key"), F.asc_nulls_last("nation_name"))
    )


def part_supply_by_region(enriched: DataFrame) -> DataFrame:
    """The supply measures per part and supplier region (distinct suppliers per region)."""
    keys = ["part_key", "region_name"]
    return _supply_measures(enriched, keys).select(*keys, *SUPPLY_MEASURE_COLUMNS)


def cheapest_offers(stg_partsupps: DataFrame) -> DataFrame:
    """For each part, every staged offer at its lowest non-NULL unit cost (ties and repeats kept).

    The minimum is a partial aggregation per part; the rows are found again with an
    equi-join on (part, cost), so even a part with very many offers is spread by cost.
    """
    priced = stg_partsupps.where(F.col("part_key").isNotNull() & F.col("supply_cost").isNotNull())
    lowest = priced.groupBy("part_key").agg(F.min("supply_cost").alias("supply_cost"))
    return priced.join(lowest, on=["part_key", "supply_cost"], how="inner").select(*stg_partsupps.columns)


def supplier_stock_value(stg_partsupps: DataFrame) -> DataFrame:
    """Per supplier key of the offers: offer rows, units on hand and stock value at cost."""
    both = F.col("available_quantity").isNotNull() & F.col("supply_cost").isNotNull()
    value = F.col("available_quantity").cast("decimal(20,0)") * F.col("supply_cost")
    return (
        stg_partsupps.where(F.col("supplier_key").isNotNull())
        .groupBy("supplier_key")
        .agg(
            F.count(F.lit(1)).alias("offer_count"),
            F.sum("available_quantity").cast("bigint").alias("total_available_quantity"),
            F.sum(F.when(both, value)).cast("decimal(38,2)").alias("stock_value"),
        )
    )


def offers_from_lines(raw_lineitem: DataFrame) -> DataFrame:
    """Stand-in supply offers derived from order lines, one per (part, supplier) pair.

    Units on hand are the summed line quantities; the unit cost is the lowest per-unit
    price over the pair's lines, in whole cents: cents of the extended price integer-divided
    by the quantity. It is test input for sources without a supply table, not real supply data.
    """
    priced = (
        F.col("l_extendedprice").isNotNull() & F.col("l_quantity").isNotNull() & (F.col("l_quantity") != 0)
    )
    # Integer division on whole cents: (price cents × 100) div (quantity × 100).
    unit_cents = F.when(
        priced,
        F.expr("(cast(l_extendedprice * 100 as bigint) * 100) div cast(l_quantity * 100 as bigint)"),
    )
    lines = raw_lineitem.select(
        "l_partkey",
        "l_suppkey",
        "l_quantity",
        unit_cents.alias("unit_cents"),
    )
    return lines.groupBy(F.col("l_partkey").alias("ps_partkey"), F.col("l_suppkey").alias("ps_suppkey")).agg(
        F.sum("l_quantity").cast("bigint").alias("ps_availqty"),
        (F.min("unit_cents").cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)"))
        .cast("decimal(12,2)")
        .alias("ps_supplycost"),
        F.lit(None).cast("string").alias("ps_comment"),
    )
