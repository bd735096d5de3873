"""How customers come back, and what they buy together, from the staged sales alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions import measures as m


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a quarter, how many buy in each later one, and for how much.

    Net sales with a customer id and a date count.  One row for each cohort and quarter with a sale,
    the cohort's own included, where ``retention_pct`` is 100.  Sales are summed per customer and
    quarter first, so a customer's window has one row a quarter, however many sales there are.
    """
    quarter = F.year("sale_date") * 4 + F.quarter("sale_date") - 1
    bought = m.net(sales).where("src_customer_id is not null and sale_date is not null")
    active = bought.groupBy("src_customer_id", quarter.alias("quarter")).agg(F.sum("gross_revenue").alias("revenue"))
    cohort = F.min("quarter").over(Window.partitionBy("src_customer_id"))
    by_quarter = active.withColumn("cohort", cohort).groupBy("cohort", "quarter").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    # Every customer of a cohort is active in its own quarter.
    size = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("quarter"))
    return by_quarter.withColumn("cohort_customers", size).select(
        F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
        F.concat(F.lit("Q"), F.pmod("cohort", F.lit(4)) + 1).alias("cohort_quarter"),
        (F.col("quarter") - F.col("cohort")).cast("int").alias("quarters_since"),
        "cohort_customers", "active_customers",
        (100 * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"),
    ).orderBy("cohort_year", "cohort_quarter", "quarters_since")
