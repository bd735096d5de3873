"""Named queries over a folder of staging tables.

Every function here takes ``(spark, root)``, where ``root`` holds the staging
tables as ``<name>.parquet``, reads them, builds what it needs with Spark and
returns a lazy DataFrame.  They are the entry points a scheduler or notebook
calls; the building blocks live in :mod:`kirana.operators` and
:mod:`kirana.plans`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions import measures as m
from kirana.jobs import warehouse as jobs
from kirana.jobs.customer_exports import load_customer_exports
from kirana.jobs.history import replay_days
from kirana.jobs.refresh import refresh_star
from kirana.operators import dimensions as dims
from kirana.operators import quality, scd
from kirana.operators.facts import StrictStar
from kirana.operators.facts import price_sales as _price_sales
from kirana.operators.keys import assign_keys, sort_ranges
from kirana.operators.latest import latest_sales, without_id
from kirana.operators.loaded import LoadedStar
from kirana.operators.star import LenientStar
from kirana.plans import analytics, reports, review, views
from kirana.plans import customers as customer_plans
from kirana.plans.cube import sales_cube as _sales_cube
from kirana.schemas import STAGING
from kirana.sources.staging import read_staging, read_table
from kirana.streaming import loads as streams

#: Run date of the strict load when none is given: the day after the calendar
#: ends, so results do not change with the clock.
DEFAULT_RUN_DATE = dt.date(2025, 1, 1)


_BUILT_STARS: dict[tuple, LenientStar] = {}


def _staging_signature(spark: SparkSession, root: str) -> tuple:
    """Identity of the staging tables' files on any file system: names, sizes and times only."""
    tables = f"{root}/{{{','.join(STAGING)}}}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    identity = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("path"), F.sum("length"), F.bit_xor(identity)).first())


def lenient_star(spark: SparkSession, root: str, reuse: bool = True) -> LenientStar:
    """The default star over the staging tables under ``root``.

    Its dimensions are built once per session and staging state: a later
    report over the same unchanged files reuses the checkpointed dimensions,
    as reports over a loaded warehouse would.
    """
    if not reuse:
        return LenientStar(read_staging(spark, root))
    key = (spark.sparkContext.applicationId, root, _staging_signature(spark, root))
    star = _BUILT_STARS.get(key)
    if star is None:
        star = LenientStar(read_staging(spark, root))
        _BUILT_STARS[key] = star
    return star


def category_quarter_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_quarter_revenue(lenient_star(spark, root))


def store_region_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.store_region_rank(lenient_star(spark, root))


def loyalty_segments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loyalty_segments(lenient_star(spark, root))


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return analytics.promotion_effectiveness(lenient_star(spark, root))


def category_yoy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_yoy(lenient_star(spark, root))


def monthly_rolling_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_rolling_revenue(lenient_star(spark, root))


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_affinity(lenient_star(spark, root))


def festival_uplift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.festival_uplift(lenient_star(spark, root))


def weekday_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekday_performance(lenient_star(spark, root))


def batch_lineage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.batch_lineage(lenient_star(spark, root))


def fact_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fact_quality_scorecard(lenient_star(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.executive_kpis(lenient_star(spark, root))


def approx_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_executive_kpis(lenient_star(spark, root))


def approx_store_year_customers(spark: SparkSession, root: str) -> DataFrame:
    return views.approx_store_year_customers(lenient_star(spark, root))


def executive_kpis_with_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.executive_kpis_with_returns(lenient_star(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_stores(lenient_star(spark, root))


def top_stores_by_key(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_stores_by_key(lenient_star(spark, root))


def price_band_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_band_category(lenient_star(spark, root))


def festival_basket_uplift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.festival_basket_uplift(lenient_star(spark, root))


def loyalty_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loyalty_concentration(lenient_star(spark, root))


def promotion_lift_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.promotion_lift_vs_baseline(lenient_star(spark, root))


# ---- semantic views ------------------------------------------------------------

def v_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return views.v_daily_sales(lenient_star(spark, root))


def v_category_performance(spark: SparkSession, root: str) -> DataFrame:
    return views.v_category_performance(lenient_star(spark, root))


def v_store_performance(spark: SparkSession, root: str) -> DataFrame:
    return views.v_store_performance(lenient_star(spark, root))


def semantic_views_publish(spark: SparkSession, root: str) -> DataFrame:
    """Register the three views over the default star; one row per view with its row count."""
    return views.publish_views(lenient_star(spark, root))


# ---- console reports ---------------------------------------------------------------

def report_yoy(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_yoy(lenient_star(spark, root))


def report_region_format(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_region_format(lenient_star(spark, root))


def report_festival(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_festival(lenient_star(spark, root))


def report_loyalty_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_loyalty_share(lenient_star(spark, root))


def report_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_quality(lenient_star(spark, root))


def report_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_kpis(lenient_star(spark, root))


# ---- dashboard and workbook -----------------------------------------------------------

def dash_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_kpis(lenient_star(spark, root))


def dash_yearly(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_yearly(lenient_star(spark, root))


def dash_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_category(lenient_star(spark, root))


def dash_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_monthly(lenient_star(spark, root))


def dash_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_region(lenient_star(spark, root))


def dash_promotion(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_promotion(lenient_star(spark, root))


def dash_loyalty(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_loyalty(lenient_star(spark, root))


def dash_festival(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_festival(lenient_star(spark, root))


def dash_price_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_price_band(lenient_star(spark, root))


def dash_top_stores(spark: SparkSession, root: str) -> DataFrame:
    return reports.dash_top_stores(lenient_star(spark, root))


def monthly_revenue_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_bands(reports.dash_monthly(lenient_star(spark, root)))


def approx_monthly_revenue_bands(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue bands where approximate cuts would do.

    There is one row per month, so exact cuts cost nothing more; approximate ones
    don't interpolate and would be far off in a short series.
    """
    return monthly_revenue_bands(spark, root)


def category_margin_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_margin_bands(reports.dash_category(lenient_star(spark, root)))


def promotion_discount_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.promotion_discount_bands(reports.dash_promotion(lenient_star(spark, root)))


def loyalty_revenue_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyalty_revenue_mix(reports.dash_loyalty(lenient_star(spark, root)))


# ---- dimension and fact builders ----------------------------------------------------

def dim_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_customer_snapshot(read_table(spark, root, "stg_customers"))


def dim_customer_clean(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return dims.dim_customer_clean(read_table(spark, root, "stg_customers"), run_date)


def dim_product_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_product_snapshot(read_table(spark, root, "stg_products"))


def dim_product_clean(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_product_clean(read_table(spark, root, "stg_products"))


def dim_store_build(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_store(read_table(spark, root, "stg_stores"), read_table(spark, root, "region_map"))


def dim_promotion_build(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_promotion(read_table(spark, root, "promotions"))


def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension (it depends on no staging table)."""
    return dims.dim_date(spark)


def price_sales(spark: SparkSession, root: str) -> DataFrame:
    return _price_sales(read_staging(spark, root))


def fact_sales_lenient(spark: SparkSession, root: str) -> DataFrame:
    return lenient_star(spark, root).fact


def strict_star(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> StrictStar:
    """The strict star; it shares the date, store and promotion dimensions of
    the default star already built for the same staging folder, if any."""
    default = lenient_star(spark, root)
    return StrictStar(default.staging, run_date).share_dimensions(default)


def fact_sales_strict(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return strict_star(spark, root, run_date).fact


def strict_rejects_by_reason(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return strict_star(spark, root, run_date).rejects_by_reason()


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Gapless customer keys in natural-key order, assigned without a single-task sort."""
    customers = read_table(spark, root, "stg_customers").select("src_customer_id", "etl_load_date")
    return assign_keys(customers, ["src_customer_id", "etl_load_date"], "customer_key",
                       partitions=sort_ranges(customers))


# ---- data quality --------------------------------------------------------------------

def dq_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_null_counts(read_table(spark, root, "stg_sales"), read_table(spark, root, "stg_customers"))


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicates(read_table(spark, root, "stg_sales"))


def dq_negative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_negative_revenue(read_table(spark, root, "stg_sales"))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_orphans(read_table(spark, root, "stg_sales"), read_table(spark, root, "stg_customers"))


def dq_date_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_date_range(read_table(spark, root, "stg_sales"))


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_gate(read_staging(spark, root))


def staging_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.staging_column_profile(read_staging(spark, root))


def dq_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key and not-null checks over the default star."""
    star = lenient_star(spark, root)
    return quality.dq_constraints(star.dimensions(), star.fact)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    star = lenient_star(spark, root)
    # Keys do not change how many rows the fact has, so count it without them.
    return quality.table_inventory(star.staging, star.dimensions(), star.sales())


def load_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_totals(lenient_star(spark, root).sales())


# ---- type-2 customer history -------------------------------------------------------

def _history(spark: SparkSession, root: str) -> tuple[LenientStar, scd.Scd2Result]:
    """The default star and its customer history (applied once per star)."""
    star = lenient_star(spark, root)
    if star.staging.changes is None:
        raise ValueError(f"no customer_changes table under {root}")
    if "_history" not in star.__dict__:
        result = scd.scd2_apply(star.dim_customer, star.staging.changes)
        folder = jobs.run_folder(spark, "history")
        dimension = jobs.write_table(result.dimension, folder, "dim_customer")
        rejected = jobs.write_table(result.rejected, folder, "rejected_changes")
        star.__dict__["_history"] = scd.Scd2Result(spark.read.parquet(dimension), spark.read.parquet(rejected))
    return star, star.__dict__["_history"]


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with the change feed applied as type-2 history."""
    return _history(spark, root)[1].dimension


def scd_history(spark: SparkSession, root: str) -> DataFrame:
    return scd.scd_history(_history(spark, root)[1].dimension)


def scd_audit(spark: SparkSession, root: str) -> DataFrame:
    return scd.scd_audit(_history(spark, root)[1].dimension)


def _point_in_time_sales(spark: SparkSession, root: str, attrs: dict[str, str]) -> DataFrame:
    star, applied = _history(spark, root)
    dim = applied.dimension
    versions = scd.versions_for_lookup(star.dim_customer, dim)
    default_row = dim.where(F.col("customer_key") == 1).select(*attrs).first()
    default = default_row.asDict() if default_row is not None else {}
    return scd.credit_versions(star.sales(), versions, default, attrs)


def scd2_replay_batches(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replay the change feed day by day onto the default customer dimension.

    Each day's dimension is written before the next day starts; a run with the same
    ``out_root`` resumes after the last day whose write finished.
    """
    star = lenient_star(spark, root)
    if star.staging.changes is None:
        raise ValueError(f"no customer_changes table under {root}")
    return replay_days(spark, star.dim_customer, star.staging.changes,
                       out_root or jobs.run_folder(spark, "replay"))


def scd2_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The default fact with each sale credited to the customer version valid on its date."""
    star, applied = _history(spark, root)
    versions = scd.versions_for_lookup(star.dim_customer, applied.dimension)
    return star.fact_by_month(credit=lambda sales: scd.credit_versions(sales, versions, {}))


def tier_revenue_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and customers per loyalty tier as held when each sale happened."""
    rows = _point_in_time_sales(spark, root, {"loyalty_tier": "loyalty_tier", "customer_id": "customer_id"})
    return analytics.tier_revenue(m.net(rows))


# ---- loads and exports (each run writes into a fresh folder of its own) -----------------

def staging_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging tables written from the exports under ``root``; returns the sales table."""
    return jobs.staging_ingest(spark, root, jobs.run_folder(spark, "staging"))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Default end-to-end load; returns the written fact."""
    return jobs.warehouse_build(spark, read_staging(spark, root), jobs.run_folder(spark, "warehouse"))


def warehouse_build_strict(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Strict end-to-end load (gate, cleaned dimensions, audit row, constraint report)."""
    return jobs.warehouse_build_strict(
        spark, read_staging(spark, root), jobs.run_folder(spark, "warehouse-strict"), run_date
    )


def etl_audit_row(
    spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE, log_root: str | None = None
) -> DataFrame:
    """Audit row of a strict load, appended to the log under ``log_root`` (a new one if not given)."""
    return jobs.etl_audit_row(spark, read_staging(spark, root), log_root or jobs.run_folder(spark, "audit"), run_date)


def incremental_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """One incremental run against a new fact location (so the whole backlog is new)."""
    return jobs.incremental_sales_load(spark, read_staging(spark, root), jobs.run_folder(spark, "increment"))


def reports_export(spark: SparkSession, root: str) -> DataFrame:
    return jobs.reports_export(spark, read_staging(spark, root), jobs.run_folder(spark, "reports"))


def console_report(spark: SparkSession, root: str) -> DataFrame:
    return jobs.console_report(spark, read_staging(spark, root))


# ---- streaming (each run keeps its output and checkpoint in a fresh folder) ----------

def _stream_folder(spark: SparkSession, purpose: str) -> tuple[str, str]:
    out = jobs.run_folder(spark, purpose)
    return out, os.path.join(out, "_checkpoint")


def stream_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the staged sales of ``root`` into the fact; returns all loaded rows."""
    out, cp = _stream_folder(spark, "stream-fact")
    return streams.stream_fact_load(read_staging(spark, root), os.path.join(root, "stg_sales.parquet"), out, cp)


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_folder(spark, "stream-daily")
    return streams.stream_daily_sales(read_staging(spark, root), os.path.join(root, "stg_sales.parquet"), out, cp)


def stream_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_folder(spark, "stream-quality")
    return streams.stream_quality_counts(spark, os.path.join(root, "stg_sales.parquet"), out, cp)


def stream_customer_history(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_folder(spark, "stream-history")
    base = dims.dim_customer_snapshot(read_table(spark, root, "stg_customers"))
    return streams.stream_customer_history(base, os.path.join(root, "customer_changes.parquet"), out, cp)


# ---- added analyses -------------------------------------------------------------------

def customer_tier_migration(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty-tier moves per year from the type-2 customer history."""
    star, applied = _history(spark, root)
    return scd.tier_migration(star.dim_customer, applied.dimension)


def late_arrival_impact(spark: SparkSession, root: str, report_lag_days: int = 2) -> DataFrame:
    """Revenue per sale month as first reported, and what arrived later."""
    return analytics.late_arrival_impact(read_table(spark, root, "stg_sales"), report_lag_days)


def store_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue by store opening-year cohort and sale year."""
    return analytics.store_cohort_revenue(lenient_star(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of line revenue per store format and year."""
    return analytics.basket_size_distribution(lenient_star(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first quarter buy again in later ones."""
    return customer_plans.customer_retention(read_table(spark, root, "stg_sales"))


# ---- reports and loads that run on written tables -----------------------------------------

def _written_star(spark: SparkSession, star: LenientStar | StrictStar, out: str) -> LoadedStar:
    jobs.write_star(star, out)
    return jobs.read_star(spark, out)


def sales_cube(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Totals of the written strict star at all levels of time, place and product, written as a table."""
    out = jobs.run_folder(spark, "cube")
    strict = _written_star(spark, strict_star(spark, root, run_date), out)
    return spark.read.parquet(jobs.write_table(_sales_cube(strict), out, "sales_cube"))


def load_path_comparison(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """What the strict load leaves out, from a default and a strict star that are both written."""
    out = jobs.run_folder(spark, "comparison")
    default = _written_star(spark, lenient_star(spark, root), os.path.join(out, "default"))
    strict = _written_star(spark, strict_star(spark, root, run_date), os.path.join(out, "strict"))
    return analytics.load_path_comparison(default, strict)


def yearly_business_review(spark: SparkSession, root: str) -> DataFrame:
    """The yearly review from the three views over a saved default star."""
    saved = _written_star(spark, lenient_star(spark, root), jobs.run_folder(spark, "review"))
    views.publish_views(saved)
    return review.yearly_business_review(spark)


def sales_deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each staged sale, written; rows without an id go to a table of their own."""
    sales, out = read_table(spark, root, "stg_sales"), jobs.run_folder(spark, "latest-sales")
    jobs.write_table(without_id(sales), out, "sales_without_id")
    return spark.read.parquet(jobs.write_table(latest_sales(sales), out, "stg_sales"))


def customer_export_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The customer history under ``out_root`` (a new one if not given) after the staged exports."""
    return load_customer_exports(spark, read_table(spark, root, "stg_customers"), out_root or jobs.run_folder(spark, "customers"))


def warehouse_refresh(spark: SparkSession, root: str, cut: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """The fact after two loads into a new star: what arrived up to ``cut``, and the rest."""
    staging, out = read_staging(spark, root), jobs.run_folder(spark, "refresh")
    refresh_star(spark, staging, out, until=cut)
    return refresh_star(spark, staging, out)
