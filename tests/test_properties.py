"""Conservation laws on generated inputs with unique keys.

Every line reaches the line fact once; the order fact carries exactly the revenue of lines
whose order exists; the sales report carries exactly the order fact's revenue and counts
every order once.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.plans.models import SalesModels
from tests.fixtures import write_tables

MONEY = st.decimals(min_value=Decimal("0.01"), max_value=Decimal("99999.99"), places=2)
RATE = st.decimals(min_value=Decimal("0.00"), max_value=Decimal("0.10"), places=2)


@st.composite
def sales_tables(draw):
    n_customers = draw(st.integers(1, 6))
    n_orders = draw(st.integers(0, 8))
    nations = [{"n_nationkey": k, "n_name": f"N{k}", "n_regionkey": k % 2, "n_comment": "c"} for k in range(3)]
    regions = [{"r_regionkey": k, "r_name": f"R{k}", "r_comment": "c"} for k in range(2)]
    customers = [
        {"c_custkey": k, "c_nationkey": draw(st.integers(0, 4)), "c_loaded_at": "2024-01-01T00:00:00"}
        for k in range(1, n_customers + 1)
    ]
    orders = [
        {
            "o_orderkey": 100 + k,
            "o_custkey": draw(st.integers(1, n_customers + 2)),
            "o_orderdate": draw(st.sampled_from(["2023-02-01", "2023-05-31", "2023-12-31", "2024-01-01"])),
            "o_loaded_at": "2024-01-01T00:00:00",
        }
        for k in range(n_orders)
    ]
    lines = []
    for i in range(draw(st.integers(0, 15))):
        lines.append(
            {
                "l_orderkey": draw(st.integers(100, 100 + n_orders + 1)),
                "l_linenumber": i + 1,
                "l_partkey": 1,
                "l_suppkey": 1,
                "l_quantity": draw(st.integers(1, 50)),
                "l_extendedprice": draw(MONEY),
                "l_discount": draw(RATE),
                "l_tax": draw(RATE),
                "l_loaded_at": "2024-01-01T00:00:00",
            }
        )
    return {
        "raw_region": regions,
        "raw_nation": nations,
        "raw_customer": customers,
        "raw_orders": orders,
        "raw_lineitem": lines,
    }


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal(0)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=sales_tables())
def test_rows_and_revenue_are_conserved(spark, tables):
    models = SalesModels.from_path(spark, write_tables(tables))
    lines = tables["raw_lineitem"]
    order_keys = {o["o_orderkey"] for o in tables["raw_orders"]}
    expected_net = sum(
        (Decimal(str(x["l_extendedprice"])) * (1 - Decimal(str(x["l_discount"]))) for x in lines
         if x["l_orderkey"] in order_keys),
        Decimal(0),
    )
    assert models.fct_order_line_items.count() == len(lines)
    assert models.fct_orders.count() == len(tables["raw_orders"])
    assert _sum(models.fct_orders, "net_revenue") == expected_net
    report = models.mart_sales_by_nation_quarter
    assert _sum(report, "net_revenue") == expected_net
    assert (report.agg(F.sum("order_count")).first()[0] or 0) == len(order_keys)
    folded = models.fct_orders
    unfolded = SalesModels.from_path(spark, models.sources.base, fold_line_fact=False).fct_orders
    assert folded.exceptAll(unfolded).count() == 0 and unfolded.exceptAll(folded).count() == 0
