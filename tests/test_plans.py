"""Physical plans of the reports: no cartesian products, no Python evaluation,
net filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from kirana import queries
from tests.conftest import sample

REPORTS = [
    "category_quarter_revenue", "store_region_rank", "loyalty_segments", "promotion_effectiveness",
    "category_yoy", "monthly_rolling_revenue", "category_affinity", "festival_uplift",
    "weekday_performance", "batch_lineage", "fact_quality_scorecard", "executive_kpis",
    "top_stores", "top_stores_by_key", "price_band_category", "festival_basket_uplift",
    "loyalty_concentration", "promotion_lift_vs_baseline", "v_daily_sales", "v_category_performance",
    "v_store_performance", "report_yoy", "report_region_format", "report_festival",
    "report_loyalty_share", "report_quality", "report_kpis", "dash_kpis", "dash_yearly",
    "dash_category", "dash_monthly", "dash_region", "dash_promotion", "dash_loyalty", "dash_festival",
    "dash_price_band", "dash_top_stores", "monthly_revenue_bands", "dq_gate", "dq_orphans",
    "staging_column_profile", "scd_history", "tier_revenue_point_in_time", "store_cohort_revenue",
]
NET = {
    "category_quarter_revenue", "store_region_rank", "loyalty_segments", "category_yoy",
    "monthly_rolling_revenue", "category_affinity", "festival_uplift", "weekday_performance",
    "executive_kpis", "top_stores", "top_stores_by_key", "festival_basket_uplift",
    "loyalty_concentration", "report_yoy", "report_region_format", "report_festival",
    "report_loyalty_share", "report_kpis", "dash_kpis", "dash_yearly", "dash_monthly", "dash_region",
    "dash_loyalty", "dash_festival", "dash_price_band", "dash_top_stores", "store_cohort_revenue",
}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, name, capsys):
    df = getattr(queries, name)(spark, sample("sf0.001"))
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"
    # store_region_rank reads checkpointed, already aggregated groups; its scan
    # ran (with the same pushed filter) when the groups were checkpointed.
    if name in NET and name != "store_region_rank":
        assert "EqualTo(return_flag,0)" in plan, f"{name}: net filter not pushed to the scan"
