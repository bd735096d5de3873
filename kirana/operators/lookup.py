"""Joining the fact to dimension lookups without a fixed broadcast guess.

A lookup side is broadcast only after its row count has been measured and
found under a row limit (``kirana.lookup.broadcastRows``, default 2,000,000)
and its estimated size under a byte limit (``kirana.lookup.broadcastBytes``,
default 256 MiB, from the columns' default widths).  Larger lookups are shuffle-joined.  In the
shuffle join, fact rows whose key is null cannot match anything, so they are
spread by a salt instead of all hashing to one partition; a hot non-null key
is split by adaptive execution's skew-join handling, which replicates the one
matching lookup row to each split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
_SALT = "_kirana_salt"


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("kirana.lookup.broadcastRows", str(DEFAULT_BROADCAST_ROWS)))


def broadcast_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("kirana.lookup.broadcastBytes", str(DEFAULT_BROADCAST_BYTES)))


#: Estimated bytes per value by type (text counts 20, as Spark's size estimates do).
_WIDTHS = {
    IntegerType: 4, DateType: 4, LongType: 8, DoubleType: 8, DecimalType: 16, BooleanType: 1,
    StringType: 20,
}


def row_width(schema: StructType) -> int:
    """Estimated bytes per row of ``schema`` (unknown types count 32)."""
    return sum(_WIDTHS.get(type(f.dataType), 32) for f in schema.fields) + 8


def can_broadcast(spark: SparkSession, rows: int, schema: StructType) -> bool:
    """Whether ``rows`` rows of ``schema`` fit both the row and the byte limit."""
    return rows <= broadcast_row_limit(spark) and rows * row_width(schema) <= broadcast_byte_limit(spark)


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Count ``df`` up to the row limit (an action) and check both limits."""
    spark = df.sparkSession
    limit = broadcast_row_limit(spark) if limit is None else limit
    rows = df.limit(limit + 1).count()
    return rows <= limit and rows * row_width(df.schema) <= broadcast_byte_limit(spark)


def sized_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    broadcast: bool | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on one key column each.

    ``broadcast`` None measures ``right``.  Both key columns stay in the result.
    """
    if broadcast is None:
        broadcast = fits_broadcast(right)
    if broadcast:
        return left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    if how in ("left", "left_outer", "left_anti"):
        salted_left = left.withColumn(
            _SALT,
            F.when(F.col(left_key).isNull(), F.pmod(F.spark_partition_id(), F.lit(salt_buckets)))
            .otherwise(F.lit(0)),
        )
        # Always 0, but written so the optimizer cannot fold it into a constant
        # and drop the salt from the shuffle keys.
        salted_right = right.withColumn(_SALT + "_r", F.pmod(F.xxhash64(F.col(right_key)), F.lit(1)).cast("int"))
        cond = (salted_left[left_key] == salted_right[right_key]) & (
            salted_left[_SALT] == salted_right[_SALT + "_r"]
        )
        joined = salted_left.join(salted_right, cond, how)
        drop = [_SALT] if how == "left_anti" else [_SALT, _SALT + "_r"]
        return joined.drop(*drop)
    return left.join(right, left[left_key] == right[right_key], how)
