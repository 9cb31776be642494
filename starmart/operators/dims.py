"""Dimensions: nations with regions, customers, suppliers and parts.

No join is hinted. Geography (nations, regions) is a fixed handful of rows: the planner's
size check (table statistics, then the sizes adaptive execution measures at run time)
broadcasts it to the tasks of the larger side, and would fall back to a sort-merge join
were it ever large. Customers and suppliers grow with the data and are shuffled on their
keys; adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DIM_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_name",
    "customer_address",
    "customer_phone",
    "account_balance",
    "market_segment",
    "nation_name",
    "region_name",
)
DIM_SUPPLIER_COLUMNS = (
    "supplier_key",
    "supplier_name",
    "supplier_address",
    "supplier_phone",
    "account_balance",
    "nation_name",
    "region_name",
)
DIM_PART_COLUMNS = (
    "part_key",
    "part_name",
    "manufacturer",
    "brand",
    "part_type",
    "part_size",
    "container",
    "retail_price",
)


def dim_nations(stg_nations: DataFrame, stg_regions: DataFrame) -> DataFrame:
    """Each nation with the key and name of its region, taken from the region side.

    A nation whose region is unknown or NULL keeps one row with NULL region key and name.
    """
    n = stg_nations.alias("n")
    r = stg_regions.alias("r")
    return n.join(r, F.col("n.region_key") == F.col("r.region_key"), "left").select(
        F.col("n.nation_key").alias("nation_key"),
        F.col("n.nation_name").alias("nation_name"),
        F.col("r.region_key").alias("region_key"),
        F.col("r.region_name").alias("region_name"),
    )


def _with_geography(entities: DataFrame, dim_nations_df: DataFrame) -> DataFrame:
    geo = dim_nations_df.select("nation_key", "nation_name", "region_name")
    return entities.join(geo, on="nation_key", how="left")


def dim_customers(stg_customers: DataFrame, dim_nations_df: DataFrame) -> DataFrame:
    """Each staged customer row with its nation and region names (NULL when unknown)."""
    return _with_geography(stg_customers, dim_nations_df).select(*DIM_CUSTOMER_COLUMNS)


def dim_suppliers(stg_suppliers: DataFrame, dim_nations_df: DataFrame) -> DataFrame:
    """Each staged supplier row with its nation and region names (NULL when unknown)."""
    return _with_geography(stg_suppliers, dim_nations_df).select(*DIM_SUPPLIER_COLUMNS)


def dim_parts(stg_parts: DataFrame) -> DataFrame:
    """The part catalog without its comment, one row per staged part row."""
    return stg_parts.select(*DIM_PART_COLUMNS)
