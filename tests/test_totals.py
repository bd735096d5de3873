"""Reports add up sales before they join them to members."""

from __future__ import annotations

import pytest

from kirana import queries
from kirana.operators.star import LenientStar
from kirana.plans import analytics
from tests.builders import D, customer, product, sale, staging, store
from tests.conftest import sample

NAMES = ["category_quarter_revenue", "loyalty_segments", "category_yoy", "price_band_category", "loyalty_concentration",
         "store_cohort_revenue", "report_region_format", "report_kpis", "dash_yearly", "dash_top_stores", "v_category_performance"]


@pytest.mark.parametrize("name", NAMES)
def test_sales_are_added_up_below_each_join(spark, name, capsys):
    df = getattr(queries, name)(spark, sample("sf0.001"))
    capsys.readouterr()
    df.explain("extended")
    lines = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    at = next(i for i, x in enumerate(lines) if "Relation" in x and "src_txn_id" in x)
    above, level = [], depth[at]
    for i in range(at - 1, -1, -1):
        if lines[i].strip() and depth[i] < level:
            above.append(lines[i].lstrip(" :+-").split()[0])
            level = depth[i]
    joins = [i for i, x in enumerate(above) if x == "Join"]
    assert joins and above.index("Aggregate") < joins[0]


def test_missing_amounts_and_unknown_members(spark):
    """Made-up sales: one of a known customer without revenue, two of unknown customers, one returned."""
    sales = [sale(1, D(2021, 1, 1), 7, 1, 1, rev="10.00", profit="1.00"), sale(2, D(2021, 1, 2), 7, 1, 1, rev=None, profit=None),
             sale(3, D(2021, 1, 3), 99, 1, 1, rev="25.00", profit="5.00"), sale(4, D(2021, 1, 3), None, 1, 1, rev="30.00", profit="3.00", ret=1)]
    st = staging(spark, sales, [customer(7, tier="Gold"), customer(8, tier="Silver")], [product(1)], [store(1)])
    row = analytics.loyalty_segments(LenientStar(st)).collect()
    assert [(r.loyalty_tier, r.customers, r.transactions, r.avg_basket_size) for r in row] == [("Gold", 1, 3, 18.0)]
    empty = LenientStar(st.with_sales(st.sales.limit(0)))
    assert analytics.loyalty_segments(empty).count() == 0
