"""The yearly business review, answered from the semantic views alone.

The views may be registered in any session over a saved warehouse (:func:`kirana.plans.views.publish_views`
with :func:`kirana.jobs.warehouse.read_star`), long after the staging tables are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def yearly_business_review(spark: SparkSession) -> DataFrame:
    """Per year: totals of the daily view, the best day, and the category and region with the highest revenue.

    Of equal days the earliest counts, of equal names the first; a null name comes last.  Days without revenue
    rank last.  Revenue of names adds up the rounded figures of their views.
    """
    daily = spark.table("v_daily_sales")
    money = {c: F.col(c).cast("decimal(24,2)") for c in ("gross_revenue", "gross_profit")}
    # The greatest of these is the best day: most revenue, then the fewest days since 1970.
    day = F.max_by("full_date", F.struct(money["gross_revenue"], -F.unix_date("full_date")))
    totals = daily.groupBy("year").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("transactions", "units_sold")),
        *(F.coalesce(F.sum(v), F.lit(0)).cast("decimal(24,2)").alias(c) for c, v in money.items()),
        F.coalesce(F.sum("returns"), F.lit(0)).cast("long").alias("returns"), day.alias("best_day"))
    result = totals
    for view, name in (("v_category_performance", "category"), ("v_store_performance", "region")):
        result = result.join(_top(spark.table(view), name), "year", "left")
    return result.orderBy("year")


def _top(view: DataFrame, name: str) -> DataFrame:
    """The name with the highest revenue of each year."""
    revenue = F.coalesce(F.sum(F.col("revenue_crore").cast("decimal(24,2)")), F.lit(0))
    sums = view.groupBy("year", name).agg(revenue.alias("revenue"))
    order = F.struct((-F.col("revenue")).alias("less"), F.col(name).isNull().alias("unnamed"), F.col(name).alias("name"))
    return sums.groupBy("year").agg(F.min(order).alias("first")).select("year", F.col("first.name").alias(f"top_{name}"))
