"""Approximate variants stay within their stated tolerances of the exact reports."""

from __future__ import annotations

from kirana import queries
from tests.conftest import sample


def _close(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approx_kpis_within_five_percent(spark):
    root = sample("sf0.01")
    exact = queries.executive_kpis(spark, root).first().asDict()
    approx = queries.approx_executive_kpis(spark, root).first().asDict()
    for col in ("unique_customers", "active_stores", "products_sold"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]
    for col in exact:
        if col not in ("unique_customers", "active_stores", "products_sold"):
            assert approx[col] == exact[col]


def test_approx_store_view_within_tolerance(spark):
    root = sample("odd")
    keys = ["store_name", "city", "state", "region", "store_format", "store_tier", "year"]
    exact = {tuple(r[k] for k in keys): r for r in queries.v_store_performance(spark, root).collect()}
    approx = {tuple(r[k] for k in keys): r for r in queries.approx_store_year_customers(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, r in exact.items():
        a = approx[k]
        assert _close(a.unique_customers, r.unique_customers)
        assert (a.transactions, a.revenue_crore, a.profit_crore, a.avg_margin_pct) == (
            r.transactions, r.revenue_crore, r.profit_crore, r.avg_margin_pct)


def test_approx_bands_differ_only_between_cuts(spark):
    root = sample("sf0.01")
    exact = {r.year_month: r for r in queries.monthly_revenue_bands(spark, root).collect()}
    approx = {r.year_month: r for r in queries.approx_monthly_revenue_bands(spark, root).collect()}
    assert exact.keys() == approx.keys()
    values = sorted(r.revenue_crore for r in exact.values())

    def quantile(q):
        pos = q * (len(values) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    lo_band = (quantile(0.49), quantile(0.51))
    hi_band = (quantile(0.74), quantile(0.76))
    for ym, r in exact.items():
        if r.band != approx[ym].band:
            v = r.revenue_crore
            assert lo_band[0] <= v <= lo_band[1] or hi_band[0] <= v <= hi_band[1]
