"""Structured Streaming loads: the fact, the daily view, quality counts and
customer history, each restartable from its checkpoint.

Staged sales arrive as Parquet files in a folder and are read as a stream
under the declared schema.  Dimensions are static DataFrames built from the
full staging tables (stream-static joins).  Sinks are written per micro-batch
with ``foreachBatch`` into a folder named for the batch id and overwritten if
the batch is replayed, so a restart after a failure neither loses nor repeats
rows (exactly-once output with an at-least-once trigger).

Stateful aggregations (daily view, quality counts) keep one state row per day,
bounded by the calendar; late rows update their own day's totals, never the
day they arrive.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana import schemas
from kirana.functions import measures as m
from kirana.jobs.members import with_lasting_keys
from kirana.jobs.warehouse import write_fact
from kirana.operators import scd
from kirana.operators.keys import assign_keys
from kirana.operators.star import FACT_COLUMNS, LenientStar
from kirana.session import is_committed, is_file
from kirana.sources.staging import Staging

#: Sales keys of micro-batch ``b`` start at ``b * KEY_BLOCK + 1``; a batch may
#: hold fewer rows than this, so keys never collide across batches.
KEY_BLOCK = 10**12
_EPOCH = "stream_batch"


#: Files that a micro-batch takes at most, so that a long backlog is loaded in steps.
FILES_PER_BATCH = 1000


def staged_stream(spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of one staging table under its declared schema.

    ``path`` is a folder receiving files of that table, or a single file (then
    its folder is watched for files of the same name), on any file system.
    """
    reader = spark.readStream.schema(schemas.STAGING[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _epoch_path(root: str, epoch: int) -> str:
    return os.path.join(root, f"{_EPOCH}={epoch}")


# ---- fact -------------------------------------------------------------------------------

def stream_fact_load(staging: Staging, sales_path: str, out_root: str, checkpoint: str) -> DataFrame:
    """Turn arriving staged sales into lenient fact rows, appended per batch by
    ``etl_batch_id``; returns everything loaded so far.

    The dimensions are kept beside the fact, so a restart adds new members and the sales
    loaded before it keep theirs."""
    spark = staging.spark
    star = with_lasting_keys(LenientStar(staging), out_root)
    stream = staged_stream(spark, sales_path, "stg_sales")
    rows = star.over_sales(stream).fact_rows()
    target = os.path.join(out_root, "fact_sales")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        keyed = assign_keys(batch, ["src_txn_id"], "sales_key", start=epoch * KEY_BLOCK + 1)
        write_fact(keyed.select(*FACT_COLUMNS), target, f"{_EPOCH}={epoch}")

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint)
    return read_stream_fact(spark, out_root)


def read_stream_fact(spark: SparkSession, out_root: str) -> DataFrame:
    path = os.path.join(out_root, "fact_sales")
    try:
        return spark.read.parquet(path).select(*FACT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], schemas.FACT_SALES)


# ---- daily view ------------------------------------------------------------------------

_DAY_KEYS = ["full_date", "year", "month_name", "quarter", "is_weekend", "is_festival_month"]


def stream_daily_sales(staging: Staging, sales_path: str, out_root: str, checkpoint: str) -> DataFrame:
    """Keep the daily sales view current as sales stream in; returns the view."""
    spark = staging.spark
    stream = staged_stream(spark, sales_path, "stg_sales")
    rows = LenientStar(staging).over_sales(stream).sales(date=_DAY_KEYS)
    totals = rows.groupBy(*_DAY_KEYS).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.sum("gross_revenue").alias("rev"),
        F.sum("gross_profit").alias("profit"),
        F.sum("profit_margin_pct").alias("margin_sum"),
        F.count("profit_margin_pct").alias("margin_n"),
        F.sum(F.col("return_flag").cast("bigint")).alias("returns"),
    )
    target = os.path.join(out_root, "daily_totals")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(target, epoch))

    _run(totals.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    latest = _latest_per_key(spark, target, ["full_date"])
    return latest.select(
        *_DAY_KEYS, "transactions", "units_sold",
        m.rnd("rev", 2).alias("gross_revenue"), m.rnd("profit", 2).alias("gross_profit"),
        m.rnd(m.div(F.col("margin_sum"), F.col("margin_n").cast("decimal(20,0)")), 2).alias("avg_margin_pct"),
        "returns",
    )


def _latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest emitted row per key across all batch folders."""
    updates = spark.read.parquet(root)
    value_cols = [c for c in updates.columns if c not in (*keys, _EPOCH)]
    best = F.max_by(F.struct(*value_cols), F.col(_EPOCH)).alias("_v")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# ---- quality counts ----------------------------------------------------------------------

def stream_quality_counts(spark: SparkSession, sales_path: str, out_root: str, checkpoint: str) -> DataFrame:
    """Running data-quality counts per arrival day as staged sales stream in."""
    stream = staged_stream(spark, sales_path, "stg_sales")
    d = F.col("sale_date")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = stream.groupBy("etl_load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("gross_revenue").isNull()).alias("null_revenue"),
        n(F.col("gross_revenue") < 0).alias("negative_revenue"),
        n(F.col("src_customer_id").isNull()).alias("null_customer_id"),
        n(F.col("quantity") <= 0).alias("zero_quantity"),
        n((d < F.lit("2020-01-01").cast("date")) | (d > F.lit("2024-12-31").cast("date"))).alias("out_of_range"),
        n(d.isNull()).alias("null_sale_date"),
    )
    target = os.path.join(out_root, "quality_counts")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(target, epoch))

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return _latest_per_key(spark, target, ["etl_load_date"])


# ---- customer history -------------------------------------------------------------------

def stream_customer_history(
    base_dim: DataFrame, changes_path: str, out_root: str, checkpoint: str
) -> DataFrame:
    """Apply arriving loyalty-tier changes to the type-2 customer dimension.

    Each micro-batch reads the dimension version left by the previous batch,
    applies its changes and writes the next version; a replayed batch rewrites
    the same version, so a restart from the checkpoint gives the same history.
    Returns the newest version.
    """
    spark = base_dim.sparkSession
    versions = os.path.join(out_root, "dim_customer_versions")
    base_path = os.path.join(versions, "version=0")
    if not is_committed(spark, base_path):
        base_dim.write.mode("overwrite").parquet(base_path)
    stream = staged_stream(spark, changes_path, "customer_changes")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        previous = spark.read.parquet(_version_path(versions, _newest_version(spark, versions, below=epoch + 1)))
        result = scd.scd2_apply(previous, batch)
        result.dimension.write.mode("overwrite").parquet(_version_path(versions, epoch + 1))

    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(_version_path(versions, _newest_version(spark, versions)))


def _version_path(root: str, n: int) -> str:
    return os.path.join(root, f"version={n}")


def _newest_version(spark: SparkSession, root: str, below: int | None = None) -> int:
    """The newest version whose write finished."""
    listed = spark.read.parquet(root).select("version").distinct()
    if below is not None:
        listed = listed.where(F.col("version") < below)
    numbers = (row[0] for row in listed.orderBy(F.desc("version")).toLocalIterator())
    return int(next(n for n in numbers if is_committed(spark, _version_path(root, n))))
