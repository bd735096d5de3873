"""Console and dashboard reports over the default star.

The console reports (``report_*``) and the dashboard and workbook tables
(``dash_*``) resemble the analyses but differ in grain, filter or column
names, so each has its own function.  The banding helpers colour dashboard
rows for charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions import measures as m
from kirana.functions import totals as t
from kirana.operators.star import LenientStar
from kirana.plans import analytics

_REV = "_rev"


# ---- console reports ----------------------------------------------------------

def report_yoy(star: LenientStar, first: int = 20) -> DataFrame:
    """Net yearly revenue per category with growth over the previous existing
    year, first rows by category and year."""
    sales = star.summed_sales(product=["category"], date=["year"])
    g = sales.groupBy("year", "category").agg(t.revenue_crore().alias("revenue_crore"))
    prev = F.lag("revenue_crore").over(Window.partitionBy("category").orderBy("year"))
    return (
        g.select("year", "category", "revenue_crore", prev.alias("_prev"))
        .select("year", "category", "revenue_crore",
                analytics._growth(F.col("revenue_crore"), F.col("_prev")).alias("yoy_growth"))
        .orderBy(F.col("category").asc_nulls_last(), F.col("year").asc_nulls_last())
        .limit(first)
    )


def report_region_format(star: LenientStar) -> DataFrame:
    """Net revenue, margin and store count by region and format, ranked over all groups."""
    sales = star.summed_sales(store=["region", "store_format"])
    g = sales.groupBy("region", "store_format").agg(
        m.distinct("store_key").alias("stores"),
        t.money_sum().alias(_REV),
        t.margin().alias("avg_margin"),
    )
    rank = F.rank().over(Window.orderBy(F.col(_REV).desc_nulls_last()))
    return g.select(
        "region", "store_format", "stores", m.per_crore(_REV).alias("revenue_crore"), "avg_margin",
        rank.cast("int").alias("rank"), F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def _period_split(star: LenientStar, on: str, off: str, with_rows: bool) -> DataFrame:
    sales = m.net(star.sales(date=["is_festival_month"]))
    aggs = [
        m.basket().alias("avg_basket"),
        m.revenue_crore().alias("revenue_crore"),
        m.mean("discount_pct", 2).alias("avg_discount"),
    ]
    if with_rows:
        aggs.insert(0, m.rows().alias("txns"))
    g = sales.groupBy("is_festival_month").agg(*aggs)
    period = F.when(F.col("is_festival_month") == 1, on).otherwise(off).alias("period")
    return g.select(period, *[c for c in g.columns if c != "is_festival_month"])


def report_festival(star: LenientStar) -> DataFrame:
    """Net festival-month against regular-month transactions, basket, revenue, discount."""
    return _period_split(star, "Festival Month", "Regular Month", with_rows=True)


def report_loyalty_share(star: LenientStar) -> DataFrame:
    """Net customers, revenue, revenue share and basket per loyalty tier."""
    sales = star.summed_sales(customer=["loyalty_tier"])
    g = sales.groupBy("loyalty_tier").agg(
        m.distinct("customer_key").alias("customers"),
        t.money_sum().alias(_REV),
        t.basket().alias("avg_basket"),
    )
    total = F.sum(_REV).over(Window.partitionBy())
    return g.select(
        "loyalty_tier", "customers", m.per_crore(_REV).alias("revenue_crore"),
        m.share_pct(F.col(_REV), total).alias("share_pct"), "avg_basket", F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def report_quality(star: LenientStar) -> DataFrame:
    """The fact scorecard narrowed to totals, bad revenue and quantity, missing date keys, score."""
    c = analytics.scorecard_counts(star.sales())
    return c.select(
        "total_records",
        F.col("zero_revenue").alias("bad_revenue"),
        F.col("zero_quantity").alias("bad_quantity"),
        "null_date_key",
        m.count_pct("_good", "total_records").alias("quality_score_pct"),
    )


def _headline(star: LenientStar, with_return_rate: bool) -> DataFrame:
    sales = star.summed_sales(customer=[])
    aggs = [
        t.rows().alias("txns"),
        m.distinct("customer_key").alias("customers"),
        t.revenue_crore().alias("gmv_crore"),
        t.revenue_crore("gross_profit").alias("profit_crore"),
        t.margin().alias("avg_margin"),
        t.basket().alias("avg_basket"),
    ]
    if with_return_rate:
        aggs.append(t.return_rate().alias("return_rate"))
    return sales.agg(*aggs)


def report_kpis(star: LenientStar) -> DataFrame:
    """One-row net KPIs: transactions, customers, revenue, profit, margin, basket."""
    return _headline(star, with_return_rate=False)


CONSOLE_REPORTS = (
    ("Year-over-year category revenue", report_yoy),
    ("Revenue by region and store format", report_region_format),
    ("Festival against regular months", report_festival),
    ("Revenue share by loyalty tier", report_loyalty_share),
    ("Fact data quality", report_quality),
    ("Headline KPIs", report_kpis),
)


def console_report(star: LenientStar) -> list[tuple[str, DataFrame]]:
    """The six console reports in their running order, each with its title."""
    return [(title, fn(star)) for title, fn in CONSOLE_REPORTS]


# ---- dashboard and workbook ---------------------------------------------------

def dash_kpis(star: LenientStar) -> DataFrame:
    """Tile row: net transactions, customers, revenue, profit, margin, basket and
    return rate (0, since returns are filtered out first)."""
    return _headline(star, with_return_rate=True)


def dash_yearly(star: LenientStar) -> DataFrame:
    """Net revenue, profit, margin and customers per calendar year."""
    sales = star.summed_sales(date=["year"], customer=[])
    return sales.groupBy("year").agg(
        t.revenue_crore().alias("revenue_crore"),
        t.revenue_crore("gross_profit").alias("profit_crore"),
        t.margin().alias("avg_margin"),
        m.distinct("customer_key").alias("customers"),
    ).orderBy("year")


def dash_category(star: LenientStar) -> DataFrame:
    """Revenue, margin and return rate per product category, over all rows."""
    sales = star.summed_sales(product=["category"], net=False)
    g = sales.groupBy("category").agg(
        t.money_sum().alias(_REV), t.margin().alias("avg_margin"), t.return_rate().alias("return_rate")
    )
    return g.select(
        "category", m.per_crore(_REV).alias("revenue_crore"), "avg_margin", "return_rate", F.col(_REV)
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def dash_monthly(star: LenientStar) -> DataFrame:
    """Net revenue per calendar month at three decimals, for the trend chart."""
    sales = m.net(star.sales(date=["year_month", "year", "month_num"]))
    return sales.groupBy("year_month", "year", "month_num").agg(
        m.revenue_crore(digits=3).alias("revenue_crore")
    ).orderBy("year", "month_num")


def dash_region(star: LenientStar) -> DataFrame:
    """Net revenue, margin and store count per sales region."""
    sales = star.summed_sales(store=["region"])
    g = sales.groupBy("region").agg(
        t.money_sum().alias(_REV), t.margin().alias("avg_margin"), m.distinct("store_key").alias("stores")
    )
    return g.select(
        "region", m.per_crore(_REV).alias("revenue_crore"), "avg_margin", "stores", F.col(_REV)
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def dash_promotion(star: LenientStar) -> DataFrame:
    """Revenue, margin and row count per promotion and its listed discount, all rows."""
    sales = star.sales(promotion={"promotion_name": "promotion_name", "discount_pct": "promo_discount_pct"})
    g = sales.groupBy("promotion_name", "promo_discount_pct").agg(
        m.money_sum().alias(_REV), m.margin().alias("avg_margin"), m.rows().alias("txns")
    )
    return g.select(
        "promotion_name", F.col("promo_discount_pct").alias("discount_pct"),
        m.per_crore(_REV).alias("revenue_crore"), "avg_margin", "txns", F.col(_REV),
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def dash_loyalty(star: LenientStar) -> DataFrame:
    """Net customers, revenue and basket per loyalty tier."""
    sales = star.summed_sales(customer=["loyalty_tier"])
    g = sales.groupBy("loyalty_tier").agg(
        m.distinct("customer_key").alias("customers"), t.money_sum().alias(_REV), t.basket().alias("avg_basket")
    )
    return g.select(
        "loyalty_tier", "customers", m.per_crore(_REV).alias("revenue_crore"), "avg_basket", F.col(_REV)
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def dash_festival(star: LenientStar) -> DataFrame:
    """Net basket, revenue and discount in festival against regular months."""
    return _period_split(star, "Festival", "Regular", with_rows=False)


def dash_price_band(star: LenientStar) -> DataFrame:
    """Net revenue, margin and row count per product price band."""
    sales = star.summed_sales(product=["price_band"])
    g = sales.groupBy("price_band").agg(
        t.money_sum().alias(_REV), t.margin().alias("avg_margin"), t.rows().alias("txns")
    )
    return g.select(
        "price_band", m.per_crore(_REV).alias("revenue_crore"), "avg_margin", "txns", F.col(_REV)
    ).orderBy(F.col(_REV).desc_nulls_last()).drop(_REV)


def dash_top_stores(star: LenientStar, n: int = 20) -> DataFrame:
    """Top store groups by net revenue, grouped by name, city, state, format, region."""
    keys = ["store_name", "city", "state", "store_format", "region"]
    sales = star.summed_sales(store=keys)
    g = sales.groupBy(*keys).agg(t.money_sum().alias(_REV), t.margin().alias("avg_margin"))
    return (
        g.orderBy(F.col(_REV).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
        .limit(n)
        .select(*keys, m.per_crore(_REV).alias("revenue_crore"), "avg_margin")
    )


# ---- chart banding ----------------------------------------------------------------

def monthly_revenue_bands(monthly: DataFrame) -> DataFrame:
    """Colour each month green at or above the 0.75 quantile of all months'
    revenue, yellow at or above the median, else red (linear interpolation).

    The quantiles are window aggregates over the monthly rows, one per month.
    """
    everyone = Window.partitionBy()
    return _band_against(
        monthly,
        F.percentile("revenue_crore", 0.75).over(everyone),
        F.percentile("revenue_crore", 0.5).over(everyone),
    )


def _band_against(monthly: DataFrame, p75, p50) -> DataFrame:
    cut = monthly.select("year_month", "revenue_crore", p75.alias("_p75"), p50.alias("_p50"))
    band = (
        F.when(F.col("revenue_crore") >= F.col("_p75"), "green")
        .when(F.col("revenue_crore") >= F.col("_p50"), "yellow")
        .otherwise("red")
    )
    return cut.select("year_month", "revenue_crore", band.alias("band")).orderBy("year_month")


def category_margin_bands(category: DataFrame) -> DataFrame:
    """Margin bands: green at 30 or more, yellow at 20 or more, else red."""
    band = F.when(F.col("avg_margin") >= 30, "green").when(F.col("avg_margin") >= 20, "yellow").otherwise("red")
    return category.select("category", "avg_margin", band.alias("band"))


def promotion_discount_bands(promotion: DataFrame) -> DataFrame:
    """Discount bands: red at 40% or more, yellow at 20% or more, else green."""
    band = F.when(F.col("discount_pct") >= 40, "red").when(F.col("discount_pct") >= 20, "yellow").otherwise("green")
    return promotion.select("promotion_name", "discount_pct", band.alias("band"))


def loyalty_revenue_mix(loyalty: DataFrame) -> DataFrame:
    """Each tier's share of the rounded tier revenues (1 dp), for the revenue-mix chart."""
    rev = m.dec("revenue_crore", 20, 2)
    total = F.sum(rev).over(Window.partitionBy())
    return loyalty.select("loyalty_tier", "revenue_crore", m.share_pct(rev, total, 1).alias("share_pct"))
