"""Type-2 customer history from the successive exports of a CRM system.

Each load writes the whole dimension anew, into a folder named for the latest export that it
holds.  The newest finished folder is the dimension; a stopped load changes nothing, and an
export that is in it already is passed over.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana import schemas
from kirana.jobs.members import finished_folders, finished_parts, new_part
from kirana.operators.dimensions import OPEN_END, SNAPSHOT_AS_OF, customer_rows
from kirana.operators.keys import assign_keys, next_key_start

COLUMNS = schemas.column_names(schemas.DIM_CUSTOMER)
#: What a version says about its customer.  A change in any of these makes a new version.
ATTRIBUTES = [c for c in COLUMNS if c not in ("customer_key", "customer_id", "scd_start_date", "scd_end_date", "is_current")]


def customer_history(spark: SparkSession, root: str) -> tuple[DataFrame | None, dt.date | None]:
    """The customer dimension kept under ``root`` and the day of its latest export."""
    folders = finished_folders(spark, os.path.join(root, "dim_customer"))
    if not folders:
        return None, None
    newest = max(folders, key=os.path.basename)
    return spark.read.parquet(newest).select(*COLUMNS), _day(newest)


def _day(folder: str) -> dt.date:
    return dt.date.fromisoformat(os.path.basename(folder).removeprefix("load=")[:10])


def load_customer_exports(spark: SparkSession, customers: DataFrame, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Bring the customer history under ``root`` up to date with staged exports; returns it.

    ``customers`` may hold one export or many, each known by its ``etl_load_date``, also those that
    have been loaded.  A customer's first version starts on the day of registration if that was
    before the export.  Later exports close it and open another one if any attribute differs.
    Of several rows for a customer in an export the greatest counts.  Keys are numbered export by export,
    by customer id, and stay.  Rows without id or load date go to the table ``unidentified_customers``.
    """
    _set_aside(spark, customers.where("src_customer_id is null or etl_load_date is null"), root)
    stored, until = customer_history(spark, root)
    known = customers.where("src_customer_id is not null and etl_load_date is not null")
    if until is not None:
        known = known.where(F.col("etl_load_date") > F.lit(until))
    latest = known.agg(F.max("etl_load_date")).first()[0]
    if latest is None:
        return stored if stored is not None else spark.createDataFrame([], schemas.DIM_CUSTOMER)
    if stored is None:
        stored = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    table = _with_exports(stored, _exported(known, as_of))
    table.write.parquet(os.path.join(root, "dim_customer", new_part(latest.isoformat())))
    return customer_history(spark, root)[0]


def _set_aside(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Keep rows that can't be loaded, each as often as it has been delivered at most."""
    table = os.path.join(root, "unidentified_customers")
    kept = finished_parts(spark, table)
    new = rows if kept is None else rows.exceptAll(kept.select(*rows.columns))
    if kept is None or not new.isEmpty():
        new.write.parquet(os.path.join(table, new_part()))


def _exported(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for each customer and export: ``customer_id``, ``day``, ``said`` and ``registered``."""
    rows = customer_rows(customers, as_of)
    said = F.struct(*ATTRIBUTES)
    greatest = F.max(F.struct(said.alias("said"), F.col("scd_start_date").alias("registered"))).alias("row")
    return rows.groupBy("customer_id", F.col("_load_date").alias("day")).agg(greatest).select("customer_id", "day", "row.*")


def _with_exports(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """The dimension after further exports.  A customer has one row a day at most, so windows stay small."""
    current = stored.where("is_current = 1").select(
        "customer_id", F.lit(None).cast("date").alias("day"), F.struct(*ATTRIBUTES).alias("said"),
        F.lit(None).cast("date").alias("registered"), "customer_key", F.col("scd_start_date").alias("since"))
    rows = current.unionByName(exported, allowMissingColumns=True)
    by_day = Window.partitionBy("customer_id").orderBy(F.col("day").asc_nulls_first())
    before = F.lag(F.struct("said")).over(by_day)
    versions = rows.withColumn("first", before.isNull()).withColumn("same", F.col("said").eqNullSafe(before["said"])).where("first or not same")
    start = F.when(F.col("first"), F.least("registered", "day")).otherwise(F.col("day"))
    versions = versions.select(
        "customer_id", "customer_key", "day", "said.*", F.coalesce("since", start).alias("scd_start_date"), F.lead("day").over(by_day).alias("closed"))
    versions = versions.withColumn("scd_end_date", F.coalesce("closed", F.lit(OPEN_END))).withColumn("is_current", F.col("closed").isNull().cast("int"))
    new = versions.where("customer_key is null").drop("customer_key")
    numbered = assign_keys(new, ["day", "customer_id"], "customer_key", start=next_key_start(stored, "customer_key"))
    parts = (stored.where("is_current = 0"), versions.where("customer_key is not null"), numbered)
    return parts[0].select(*COLUMNS).unionByName(parts[1].select(*COLUMNS)).unionByName(parts[2].select(*COLUMNS))
