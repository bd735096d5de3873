"""Tables written in parts, and dimensions whose keys last from load to load.

Each load adds a folder of its own to a table (``<table>/load=<id>``).  A folder counts
once Spark has marked it as finished, so what a stopped load left behind is never read.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.keys import assign_keys, known_rows, next_key_start
from kirana.operators.star import LenientStar

#: Dimensions built from staging tables, with their keys.
MEMBER_KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_store": "store_key",
               "dim_promotion": "promotion_key"}


def new_part(label: str = "") -> str:
    """Folder name of the next part of a table; ``label`` comes first in it."""
    return f"load={label}{uuid.uuid4().hex}"


def finished_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of the finished parts of the table at ``table``."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(table, "load=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    return [status.getPath().getParent().toString() for status in found]


def finished_parts(spark: SparkSession, table: str) -> DataFrame | None:
    """All finished parts of the table at ``table``, or None before the first one."""
    folders = finished_folders(spark, table)
    if not folders:
        return None
    return spark.read.option("basePath", table).parquet(*folders).drop("load")


def new_members(fresh: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows of ``fresh`` that ``stored`` lacks, numbered above its highest key.

    Rows are compared on all columns but the key, nulls being equal.  A row that occurs
    more often in ``fresh`` is new as many times as it is missing.  New rows keep the
    order they have in ``fresh``.
    """
    columns = [c for c in fresh.columns if c != key]
    ours = fresh.select(*columns, F.col(key).alias("_place"), F.lit(1).alias("_times"))
    theirs = stored.select(*columns, F.lit(None).cast("long").alias("_place"), F.lit(-1).alias("_times"))
    missing = (
        ours.unionByName(theirs).groupBy(*columns)
        .agg(F.min("_place").alias("_place"), F.sum("_times").alias("_times"))
        .where("_times > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
    )
    numbered = assign_keys(missing, ["_place", "_copy"], key, start=next_key_start(stored, key))
    result = numbered.select(*fresh.columns)
    result.row_count = known_rows(numbered)
    return result


def returned_members(fresh: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Latest rows of ``fresh`` that ``stored`` has, but no longer as the current row of their natural id.

    A customer who goes back to an earlier tier is such a case.  The row becomes a member once more,
    numbered above the others, so that later sales take it.
    """
    natural, *others = [c for c in fresh.columns if c != key]

    def current(members: DataFrame, name: str) -> DataFrame:
        row = F.struct(key, F.struct(*others).alias("row"))
        return members.where(F.col(natural).isNotNull()).groupBy(natural).agg(F.max(row)["row"].alias(name))

    both = current(fresh, "latest").join(current(stored, "kept"), natural)
    rows = both.where(~F.col("latest").eqNullSafe(F.col("kept"))).select(natural, "latest.*")
    numbered = assign_keys(rows, [natural], key, start=next_key_start(stored, key))
    result = numbered.select(*fresh.columns)
    result.row_count = known_rows(numbered)
    return result


def with_lasting_keys(star: LenientStar, root: str) -> LenientStar:
    """``star`` with the dimensions kept under ``root``, after adding its new members.

    A member keeps its key for good, also when it is gone from staging, so sales loaded
    earlier still point to it.  A changed row is a new member; as the highest key with
    its natural id it is the one that later sales take.  One load at a time may write.
    """
    star.prepare([name.removeprefix("dim_") for name in MEMBER_KEYS])
    fresh = {name: getattr(star, name) for name in MEMBER_KEYS}
    # Each table takes a few small jobs; threads let the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=len(fresh)) as pool:
        kept = pool.map(lambda name: _kept(fresh[name], os.path.join(root, name), MEMBER_KEYS[name]), fresh)
        return star.with_dimensions(dict(zip(fresh, kept)))


def _kept(fresh: DataFrame, table: str, key: str) -> DataFrame:
    """The members stored at ``table``, after adding those of ``fresh`` that it lacks."""
    stored = finished_parts(fresh.sparkSession, table)
    added = fresh if stored is None else new_members(fresh, stored, key)
    if known_rows(added) != 0:
        added.write.parquet(os.path.join(table, new_part()))
        stored = finished_parts(fresh.sparkSession, table)
    if added is not fresh and known_rows(again := returned_members(fresh, stored, key)) != 0:
        again.write.parquet(os.path.join(table, new_part()))
        stored = finished_parts(fresh.sparkSession, table)
    return fresh if stored is None else stored.select(*fresh.columns)
