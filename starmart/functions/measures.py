"""Column expressions shared by the models: revenue, calendar quarters and ratios.

All are built-in Spark expressions, so they run inside whole-stage code generation.
Results are cast to fixed decimal types so that output schemas do not depend on session
settings such as ``spark.sql.decimalOperations.allowPrecisionLoss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact result types of the revenue arithmetic over decimal(12,2) inputs.
NET_REVENUE_TYPE = "decimal(26,4)"
GROSS_REVENUE_TYPE = "decimal(38,6)"
ORDER_NET_TYPE = "decimal(36,4)"
REPORT_NET_TYPE = "decimal(38,4)"
QUANTITY_SUM_TYPE = "decimal(22,2)"
RATIO_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue_sql(price: str, discount: str) -> str:
    """SQL text of price × (1 − discount) over the named columns (see ``net_revenue``)."""
    return f"CAST(`{price}` * (1 - `{discount}`) AS {NET_REVENUE_TYPE})"


def gross_revenue_sql(price: str, discount: str, tax: str) -> str:
    """SQL text of price × (1 − discount) × (1 + tax) over the named columns."""
    return f"CAST(`{price}` * (1 - `{discount}`) * (1 + `{tax}`) AS {GROSS_REVENUE_TYPE})"


def net_revenue(price: str, discount: str) -> Column:
    """price × (1 − discount); the discount is a fraction. NULL if either is NULL."""
    return F.expr(net_revenue_sql(price, discount))


def gross_revenue(price: str, discount: str, tax: str) -> Column:
    """price × (1 − discount) × (1 + tax), exact, no rounding. NULL if any factor is NULL."""
    return F.expr(gross_revenue_sql(price, discount, tax))


def quarter_start(day: Column | str) -> Column:
    """First day of the calendar quarter of a date, as a date (NULL stays NULL)."""
    return F.trunc(_col(day), "quarter")


def per_unit(total: Column | str, count: Column | str, dtype: str = RATIO_TYPE) -> Column:
    """total / count, rounded half-up to the scale of ``dtype``; NULL when count is 0 or NULL."""
    return (_col(total) / F.nullif(_col(count), F.lit(0))).cast(dtype)


