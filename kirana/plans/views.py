"""The semantic layer: daily, category and store performance views.

All three run over every fact row (returns included) and are unordered.
:func:`publish_views` registers them under stable names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions import calendar as cal_fn
from kirana.functions import measures as m
from kirana.functions import totals as t
from kirana.operators.star import LenientStar

VIEW_NAMES = ("v_daily_sales", "v_category_performance", "v_store_performance")


def v_daily_sales(star: LenientStar) -> DataFrame:
    """Per calendar day with sales: transactions, units, revenue, profit, margin, returns."""
    # Every other day attribute is a function of the date: group on the date
    # alone and derive the labels from the few aggregated rows.
    sales = star.sales(date=["full_date"])
    g = sales.groupBy("full_date").agg(
        m.rows().alias("transactions"),
        m.units().alias("units_sold"),
        m.rnd(F.sum("gross_revenue"), 2).alias("gross_revenue"),
        m.rnd(F.sum("gross_profit"), 2).alias("gross_profit"),
        m.margin().alias("avg_margin_pct"),
        F.sum(F.col("return_flag").cast("bigint")).alias("returns"),
    )
    day = cal_fn.attributes(F.col("full_date"), star.calendar)
    labels = [day[c].alias(c) for c in ("year", "month_name", "quarter", "is_weekend", "is_festival_month")]
    return g.select("full_date", *labels, *[c for c in g.columns if c != "full_date"])


def v_category_performance(star: LenientStar) -> DataFrame:
    """By category, subcategory, year and quarter: transactions, revenue, profit, margin."""
    sales = star.summed_sales(product=["category", "subcategory"], date=["year", "quarter"], net=False)
    return sales.groupBy("category", "subcategory", "year", "quarter").agg(
        t.rows().alias("transactions"),
        t.revenue_crore().alias("revenue_crore"),
        t.revenue_crore("gross_profit").alias("profit_crore"),
        t.margin().alias("avg_margin_pct"),
    )


STORE_VIEW_KEYS = ["store_name", "city", "state", "region", "store_format", "store_tier", "year"]


def store_year_sales(star: LenientStar) -> DataFrame:
    """Every fact row with the store attributes and year of the store view."""
    return star.sales(store=STORE_VIEW_KEYS[:-1], date=["year"], keys=["customer"])


def v_store_performance(star: LenientStar) -> DataFrame:
    """By store attributes and year (stores sharing all six attributes merge):
    transactions, revenue, profit, margin and unique customers."""
    return store_year_sales(star).groupBy(*STORE_VIEW_KEYS).agg(
        m.rows().alias("transactions"),
        m.revenue_crore().alias("revenue_crore"),
        m.revenue_crore("gross_profit").alias("profit_crore"),
        m.margin().alias("avg_margin_pct"),
        m.distinct("customer_key").alias("unique_customers"),
    )


def approx_store_year_customers(star: LenientStar, rsd: float = 0.01) -> DataFrame:
    """The store view with a HyperLogLog++ count of unique customers."""
    return store_year_sales(star).groupBy(*STORE_VIEW_KEYS).agg(
        m.rows().alias("transactions"),
        m.revenue_crore().alias("revenue_crore"),
        m.revenue_crore("gross_profit").alias("profit_crore"),
        m.margin().alias("avg_margin_pct"),
        F.approx_count_distinct("customer_key", rsd).alias("unique_customers"),
    )


def views(star: LenientStar) -> dict[str, DataFrame]:
    return {
        "v_daily_sales": v_daily_sales(star),
        "v_category_performance": v_category_performance(star),
        "v_store_performance": v_store_performance(star),
    }


def publish_views(star: LenientStar) -> DataFrame:
    """Register the three views as temporary views and report their row counts.

    Publishing again replaces the definitions.  Returns ``view_name, row_count``.
    """
    rows = []
    for name, df in views(star).items():
        spark = df.sparkSession
        df.createOrReplaceTempView(name)
        rows.append((name, spark.table(name).count()))
    return spark.createDataFrame(rows, "view_name string, row_count bigint")
