"""Dimension rules on built rows, including the labels that absorb bad data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kirana.operators import dimensions as dims
from kirana.operators.star import LenientStar
from tests.builders import D, customer, product, sale, staging, store, table


def test_fall_through_labels(spark):
    cust = customer(1)
    cust["dob"] = None
    row = dims.dim_customer_snapshot(table(spark, "stg_customers", [cust])).first()
    assert row.age is None and row.age_group == "55+"

    zero, null = product(1, mrp="0.00"), product(2)
    null["mrp"] = None
    rows = {r.product_id: r for r in dims.dim_product_snapshot(table(spark, "stg_products", [zero, null])).collect()}
    assert rows[1].price_band == "Budget" and rows[1].standard_margin_pct is None
    assert rows[2].price_band == "Luxury" and rows[2].standard_margin_pct is None

    stores = [store(1, state="Avendra"), store(2, state="avendra "), store(3, state=None)]
    regions = table(spark, "region_map", [{"state": "Avendra", "region": "West"}])
    got = {r.store_id: r.region for r in dims.dim_store(table(spark, "stg_stores", stores), regions).collect()}
    assert got == {1: "West", 2: "East", 3: "East"}


def test_calendar_and_bands(spark):
    cal = {r.full_date: r for r in dims.dim_date(spark).collect()}
    assert len(cal) == 1827
    d = cal[dt.date(2024, 3, 31)]  # a Sunday at the end of the fiscal year
    assert (d.date_key, d.day_of_week, d.day_of_week_num, d.is_weekend) == (20240331, "Sunday", 7, 1)
    assert (d.fiscal_year, d.fiscal_quarter, d.season, d.is_month_end) == (2023, "FQ4", "Spring", 1)
    n = cal[dt.date(2020, 11, 1)]
    assert (n.month_name, n.month_short, n.quarter, n.is_festival_month, n.is_month_start) == (
        "November", "Nov", "Q4", 1, 1)
    ages = spark.createDataFrame([(24,), (25,), (54,), (55,)], "a int")
    bands = [r.g for r in ages.select(dims.age_group(F.col("a")).alias("g")).collect()]
    assert bands == ["18-24", "25-34", "45-54", "55+"]


def test_promotion_dimension_and_default_keys(spark):
    st = staging(
        spark,
        [sale(1, D(2021, 1, 1), 1, 1, 1, promo="Big Sale"), sale(2, D(2021, 1, 1), 1, 1, 1, promo="big sale"),
         sale(3, D(2019, 1, 1), None, 99, 1, promo="Big Sale ")],
        [customer(1)], [product(1)], [store(1)],
    )
    star = LenientStar(st)
    promos = {r.promotion_name: (r.promotion_key, r.is_active_promo) for r in star.dim_promotion.collect()}
    assert promos == {"No Promotion": (1, 0), "Big Sale": (2, 1)}
    fact = {r.sales_key: r for r in star.fact.collect()}
    assert fact[1].promotion_key == 2
    assert fact[2].promotion_key == 1 and fact[3].promotion_key == 1  # case and padding do not match
    assert fact[3].date_key == 20200101 and fact[3].customer_key == 1 and fact[3].product_key == 1
    assert fact[1].profit_margin_pct == Decimal("40.00")
