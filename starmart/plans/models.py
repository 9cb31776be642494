"""The fixed lineage of the 19 models, wired as lazy DataFrames.

``SalesModels`` resolves each model on first use from the raw sources and caches the
resulting logical plan (not its rows). Any model can be supplied from elsewhere, for
example a stored mart read from a base namespace, through ``overrides``; consumers then
read that DataFrame instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dims, lines, orders, sales, staging, supply
from starmart.sources.raw import RawSources

STAGING_MODELS = tuple(staging.STAGED_COLUMNS)
INTERMEDIATE_MODELS = ("int_lineitem_revenue", "int_order_line_items_joined", "int_partsupp_enriched")
MART_MODELS = (
    "dim_nations",
    "dim_customers",
    "dim_suppliers",
    "dim_parts",
    "fct_order_line_items",
    "fct_orders",
    "mart_sales_by_nation_quarter",
    "mart_part_supply_by_nation",
)
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS

# Every model each mart reads directly, staging and intermediate models included.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    **{m: () for m in STAGING_MODELS},
    "int_lineitem_revenue": ("stg_lineitems",),
    "int_order_line_items_joined": ("int_lineitem_revenue", "stg_orders"),
    "int_partsupp_enriched": ("stg_partsupps", "stg_parts", "stg_suppliers", "stg_nations", "stg_regions"),
    "dim_nations": ("stg_nations", "stg_regions"),
    "dim_customers": ("stg_customers", "dim_nations"),
    "dim_suppliers": ("stg_suppliers", "dim_nations"),
    "dim_parts": ("stg_parts",),
    "fct_order_line_items": ("int_order_line_items_joined",),
    "fct_orders": ("stg_orders", "fct_order_line_items"),
    "mart_sales_by_nation_quarter": ("fct_orders", "dim_customers"),
    "mart_part_supply_by_nation": ("int_partsupp_enriched",),
}

# The marts whose rows have an order, and the columns that they are sorted by.
MART_ORDER = {
    "mart_sales_by_nation_quarter": ("nation_name", "region_name", "order_quarter"),
    "mart_part_supply_by_nation": ("part_key", "nation_name"),
}


def in_order(mart: str, stored: DataFrame) -> DataFrame:
    """The rows of a stored mart in its order, which reading several files doesn't keep."""
    keys = MART_ORDER.get(mart, ())
    return stored.orderBy(*[F.asc_nulls_last(key) for key in keys]) if keys else stored


class SalesModels:
    """Lazy access to every model of the sales build, by name or attribute.

    ``run_ts`` fixes the audit stamp of the line fact (default: the query's start time).
    With ``fold_line_fact`` (the default), the order fact is computed from revenue lines
    by aggregating before the header join instead of from the line fact, unless the line
    fact is supplied through ``overrides``; both give the same rows.
    """

    def __init__(
        self,
        sources: RawSources,
        run_ts: dt.datetime | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
        fold_line_fact: bool = True,
    ):
        self.sources = sources
        self.run_ts = run_ts
        self.fold_line_fact = fold_line_fact
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    @classmethod
    def from_path(cls, spark: SparkSession, source_dir: str, **kwargs) -> SalesModels:
        return cls(RawSources(spark, source_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in ALL_MODELS:
                raise KeyError(f"unknown model {name!r}")
            builder = getattr(self, f"_build_{name}", None)
            self._cache[name] = builder() if builder is not None else self._stage(name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_MODELS:
            return self[name]
        raise AttributeError(name)

    def is_supplied(self, name: str) -> bool:
        return name in self._cache

    def provide(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (e.g. the stored copy of a mart) for ``name`` from now on."""
        self._cache[name] = df

    def _stage(self, name: str) -> DataFrame:
        return staging.stage(self.sources.table(staging.STAGING_SOURCE[name]), name)

    def _build_int_lineitem_revenue(self) -> DataFrame:
        return lines.int_lineitem_revenue(self["stg_lineitems"])

    def _build_int_order_line_items_joined(self) -> DataFrame:
        return lines.int_order_line_items_joined(self["int_lineitem_revenue"], self["stg_orders"], self.run_ts)

    def _build_int_partsupp_enriched(self) -> DataFrame:
        return supply.int_partsupp_enriched(
            self["stg_partsupps"], self["stg_parts"], self["stg_suppliers"], self["stg_nations"], self["stg_regions"]
        )

    def _build_dim_nations(self) -> DataFrame:
        return dims.dim_nations(self["stg_nations"], self["stg_regions"])

    def _build_dim_customers(self) -> DataFrame:
        return dims.dim_customers(self["stg_customers"], self["dim_nations"])

    def _build_dim_suppliers(self) -> DataFrame:
        return dims.dim_suppliers(self["stg_suppliers"], self["dim_nations"])

    def _build_dim_parts(self) -> DataFrame:
        return dims.dim_parts(self["stg_parts"])

    def _build_fct_order_line_items(self) -> DataFrame:
        return lines.fct_order_line_items(self["int_order_line_items_joined"])

    def _build_fct_orders(self) -> DataFrame:
        if self.fold_line_fact and not self.is_supplied("fct_order_line_items"):
            return orders.fct_orders_from_lines(self["stg_orders"], self["int_lineitem_revenue"])
        return orders.fct_orders(self["stg_orders"], self["fct_order_line_items"])

    def _build_mart_sales_by_nation_quarter(self) -> DataFrame:
        return sales.mart_sales_by_nation_quarter(self["fct_orders"], self["dim_customers"])

    def _build_mart_part_supply_by_nation(self) -> DataFrame:
        return supply.mart_part_supply_by_nation(self["int_partsupp_enriched"])
