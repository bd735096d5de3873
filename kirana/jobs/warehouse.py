"""End-to-end loads that write tables: ingest, default and strict builds,
incremental fact loads, audit logging and report export.

Every writer overwrites whole tables (or appends only committed batches), so
a rerun after a stop part-way yields the same contents.  The fact is laid out
by ``etl_batch_id`` (one folder per sale month); a month holding a large share
of the rows is split over several writer tasks by adaptive execution's
rebalancing instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from kirana import schemas
from kirana.functions.calendar import Calendar
from kirana.jobs.members import MEMBER_KEYS, finished_parts, new_part, with_lasting_keys
from kirana.operators import quality
from kirana.operators.dimensions import dim_date
from kirana.operators.facts import StrictStar
from kirana.operators.keys import known_rows, next_key_start
from kirana.operators.loaded import LoadedStar
from kirana.operators.star import FACT_COLUMNS, LenientStar
from kirana.plans import reports
from kirana.session import checkpoint_dir, is_committed
from kirana.sources.staging import Staging, read_table

STAGING_TABLES = ("stg_sales", "stg_customers", "stg_products", "stg_stores")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's output, under the session's checkpoint storage."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "kirana-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _table(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    path = _table(root, name)
    df.write.mode(mode).parquet(path)
    return path


def write_fact(fact: DataFrame, root: str, name: str = "fact_sales", mode: str = "overwrite", by_month: bool = False) -> str:
    """Write the fact partitioned by ``etl_batch_id``, sorted by date and key inside files.

    The rebalance hint groups rows by month for few files per folder while
    adaptive execution splits a month too large for one task and merges
    small ones.  A fact that a star has dealt to tasks ``by_month`` needs no such shuffle.
    """
    path = _table(root, name)
    (
        (fact if by_month else fact.hint("rebalance", "etl_batch_id"))
        .sortWithinPartitions("etl_batch_id", "date_key", "sales_key")
        .write.mode(mode)
        .partitionBy("etl_batch_id")
        .parquet(path)
    )
    return path


def read_fact(spark: SparkSession, root: str, name: str = "fact_sales") -> DataFrame:
    return spark.read.parquet(_table(root, name)).select(*FACT_COLUMNS)


# ---- warehouse layout ------------------------------------------------------------------

#: Tables of each warehouse layer with their declared schemas.
LAYERS = {
    "staging": {"stg_customers": schemas.STG_CUSTOMERS, "stg_products": schemas.STG_PRODUCTS,
                "stg_stores": schemas.STG_STORES, "stg_sales": schemas.STG_SALES},
    "dimensions": {"dim_date": schemas.DIM_DATE, "dim_customer": schemas.DIM_CUSTOMER,
                   "dim_product": schemas.DIM_PRODUCT, "dim_store": schemas.DIM_STORE,
                   "dim_promotion": schemas.DIM_PROMOTION},
    "facts": {"fact_sales": schemas.FACT_SALES},
    "analytics": {"etl_audit_log": schemas.ETL_AUDIT_LOG},
}


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create the four layers as folders of empty, typed Parquet tables.

    Existing tables are left untouched, so this is safe to run before every
    load.  Returns ``layer, table_name, path`` for each table.
    """
    rows = []
    for layer, tables in LAYERS.items():
        for name, schema in tables.items():
            path = os.path.join(root, layer, name)
            if _existing(spark, path) is None:
                spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            rows.append((layer, name, path))
    return spark.createDataFrame(rows, "layer string, table_name string, path string")


# ---- ingest ------------------------------------------------------------------------

def staging_ingest(spark: SparkSession, source_root: str, target_root: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read the four staging exports under their declared schemas (bound by column
    name) and write them as typed tables; returns the written sales table.

    Nothing is cleaned or de-duplicated; a rerun overwrites the tables.  For ``multi_line``
    see :func:`kirana.sources.staging.read_table`.
    """
    for name in STAGING_TABLES:
        write_table(read_table(spark, source_root, name, fmt, multi_line), target_root, name)
    return spark.read.parquet(_table(target_root, "stg_sales")).select(
        *schemas.column_names(schemas.STG_SALES)
    )


def write_star(star: LenientStar | StrictStar, root: str) -> dict[str, DataFrame]:
    """Write a star's dimensions and fact under ``root``; returns the dimensions by table name."""
    dims = star.prepare([name.removeprefix("dim_") for name in MEMBER_KEYS]).dimensions()
    for name, df in dims.items():
        write_table(df, root, name)
    write_fact(star.fact_by_month(), root, by_month=True)
    return dims


# ---- default build -------------------------------------------------------------------

def warehouse_build(spark: SparkSession, staging: Staging, out_root: str) -> DataFrame:
    """Build and write the five dimensions and the lenient fact; also write the
    table inventory and control totals.  Returns the written fact."""
    dims = write_star(LenientStar(staging), out_root)
    written = {name: spark.read.parquet(_table(out_root, name)) for name in dims}
    fact = read_fact(spark, out_root)
    write_table(quality.table_inventory(staging, written, fact), out_root, "table_inventory")
    write_table(quality.load_totals(fact), out_root, "load_totals")
    return fact


# ---- strict build ----------------------------------------------------------------------

def audit_row(
    spark: SparkSession, run_date: dt.date, extracted: int, loaded: int, started: float,
    table: str = "fact_sales",
) -> DataFrame:
    rows = [(
        int(time.time() * 1000), f"BATCH_{run_date.isoformat()}", table, run_date, extracted, loaded,
        extracted - loaded, "SUCCESS" if loaded > 0 else "FAILED", None, int(round(time.time() - started)),
    )]
    return spark.createDataFrame(rows, schemas.ETL_AUDIT_LOG)


def warehouse_build_strict(
    spark: SparkSession, staging: Staging, out_root: str, run_date: dt.date
) -> DataFrame:
    """Strict load: staging checks and gate first (nothing is written when it
    fails), then the cleaned dimensions and strict fact, one appended audit row
    and a constraint report over the written star.  Returns the written fact."""
    started = time.time()
    quality.enforce_gate(quality.dq_gate(staging))
    dims = write_star(StrictStar(staging, run_date), out_root)
    fact = read_fact(spark, out_root)
    extracted = staging.sales.count()
    loaded = fact.count()
    write_table(audit_row(spark, run_date, extracted, loaded, started), out_root, "etl_audit_log", mode="append")
    written = {name: spark.read.parquet(_table(out_root, name)) for name in dims}
    write_table(quality.dq_constraints(written, fact), out_root, "dq_constraints")
    return fact


def etl_audit_row(spark: SparkSession, staging: Staging, log_root: str, run_date: dt.date) -> DataFrame:
    """Count a strict load for ``run_date`` and append its audit row to the log."""
    started = time.time()
    star = StrictStar(staging, run_date)
    extracted = staging.sales.count()
    loaded = star.fact_rows().count()
    row = audit_row(spark, run_date, extracted, loaded, started)
    write_table(row, log_root, "etl_audit_log", mode="append")
    return row


# ---- incremental load ------------------------------------------------------------------

def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finished_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table whose write finished, or None."""
    path = _table(root, name)
    return spark.read.parquet(path) if is_committed(spark, path) else None


def loaded_sales(spark: SparkSession, fact_root: str) -> DataFrame | None:
    """The fact of all finished incremental loads, or None before the first one."""
    found = finished_parts(spark, _table(fact_root, "fact_sales"))
    return None if found is None else found.select(*FACT_COLUMNS)


def read_star(spark: SparkSession, root: str) -> LoadedStar:
    """The star that :func:`warehouse_build`, :func:`warehouse_build_strict` or
    :func:`incremental_sales_load` wrote under ``root``; every report runs on it."""
    def stored(name: str) -> DataFrame:
        parts = finished_parts(spark, _table(root, name))
        return spark.read.parquet(_table(root, name)) if parts is None else parts

    calendar = Calendar()
    tables = {"dim_date": dim_date(spark, calendar), **{name: stored(name) for name in MEMBER_KEYS}}
    return LoadedStar(stored("fact_sales").select(*FACT_COLUMNS), tables, calendar)


def incremental_sales_load(spark: SparkSession, staging: Staging, fact_root: str) -> DataFrame:
    """Add to the fact the staged sales that arrived after the high-water mark.

    The mark is the greatest load date in the finished loads (:func:`loaded_sales`); a
    stopped run does not move it, and its rerun adds the same rows.  Sales without a
    load date can't be told from later arrivals: the first load takes them and keeps a copy of
    them in ``undated_loaded``, later ones set those beyond them aside in ``undated_sales``.  New sales keys continue above the highest
    existing key.  The dimensions are kept beside the fact with lasting keys
    (:func:`kirana.jobs.members.with_lasting_keys`).  Returns the rows this run added.
    """
    existing, start = loaded_sales(spark, fact_root), 1
    sales = staging.sales
    undated = sales.where(F.col("etl_load_date").isNull())
    if existing is None:
        write_table(undated, fact_root, "undated_loaded")
    else:
        mark = existing.agg(F.max("etl_load_date")).first()[0]
        start = next_key_start(existing, "sales_key")
        loaded = finished_table(spark, fact_root, "undated_loaded")
        write_table(undated if loaded is None else undated.exceptAll(loaded), fact_root, "undated_sales")
        if mark is None:
            sales = sales.where(F.col("etl_load_date").isNotNull())
        else:
            sales = sales.where(F.col("etl_load_date") > F.lit(mark.isoformat()).cast("date"))
    star = with_lasting_keys(LenientStar(staging.with_sales(sales)), fact_root)
    new = star.fact_by_month(start)
    if not known_rows(new):
        return new
    loads, name = _table(fact_root, "fact_sales"), new_part()
    write_fact(new, loads, name, by_month=True)
    return read_fact(spark, loads, name)


# ---- report export ---------------------------------------------------------------------

EXPORTED_REPORTS = ("dash_kpis", "dash_yearly", "dash_category", "dash_region", "dash_top_stores",
                    "dash_promotion", "table_inventory")


def reports_export(spark: SparkSession, staging: Staging, out_root: str) -> DataFrame:
    """Write the workbook's report tables, one folder each; returns their row counts."""
    star = LenientStar(staging)
    tables = {
        "dash_kpis": reports.dash_kpis(star),
        "dash_yearly": reports.dash_yearly(star),
        "dash_category": reports.dash_category(star),
        "dash_region": reports.dash_region(star),
        "dash_top_stores": reports.dash_top_stores(star),
        "dash_promotion": reports.dash_promotion(star),
        "table_inventory": quality.table_inventory(staging, star.dimensions(), star.sales()),
    }
    counts = []
    for name in EXPORTED_REPORTS:
        write_table(tables[name].coalesce(1), out_root, name)
        counts.append((name, spark.read.parquet(_table(out_root, name)).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def console_report(spark: SparkSession, staging: Staging) -> DataFrame:
    """The six console reports in order, as ``report_order, report_name, row_json``
    rows (each result row as JSON, in the report's own order)."""
    star = LenientStar(staging)
    parts = []
    for i, (title, fn) in enumerate(reports.CONSOLE_REPORTS, start=1):
        df = fn(star)
        parts.append(df.select(
            F.lit(i).alias("report_order"), F.lit(title).alias("report_name"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"),
            F.monotonically_increasing_id().alias("row_position"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

