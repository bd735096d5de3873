"""Every report with a DuckDB statement matches it on the sample and odd tables."""

from __future__ import annotations

import pytest

from kirana import queries
from kirana.plans import oracle
from tests.conftest import assert_same_rows, duck_rows, rows_of, sample

# Reports whose row order is part of their definition: the columns of their
# sort key.  Rows that tie on the key may come back in either order, so the
# ordered check compares the key columns only.
ORDERED = {
    "category_quarter_revenue": ["year", "quarter", "revenue_crore"],
    "category_yoy": ["category", "year"],
    "monthly_rolling_revenue": ["year_month"],
    "category_affinity": ["co_occurrence_days", "category_a", "category_b"],
    "festival_uplift": ["period_type"],
    "batch_lineage": ["etl_batch_id"],
    "top_stores": ["revenue_crore"],
    "top_stores_by_key": ["store_key"],
    "dash_top_stores": ["revenue_crore"],
    "report_yoy": ["category", "year"],
    "dash_monthly": ["year_month"],
    "dash_yearly": ["year"],
    "weekday_performance": ["revenue_crore"],
    "store_region_rank": ["region", "revenue_crore"],
    "price_band_category": ["price_band", "revenue_crore"],
    "customer_tier_migration": ["year"],
    "store_cohort_revenue": ["opening_year", "year"],
}


@pytest.mark.parametrize("name", oracle.available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    root = sample(scale)
    df = getattr(queries, name)(spark, root)
    cols, expected = duck_rows(root, oracle.statement(name))
    assert df.columns == cols
    actual = rows_of(df)
    assert_same_rows(actual, expected, ordered=False)
    if name in ORDERED:
        idx = [cols.index(c) for c in ORDERED[name]]
        project = lambda rows: [tuple(r[i] for i in idx) for r in rows]
        assert_same_rows(project(actual), project(expected), ordered=True)
