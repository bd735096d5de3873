"""Gapless surrogate keys without funnelling rows through one task.

A global ``row_number()`` runs in a single partition, and
``monotonically_increasing_id()`` alone is neither gapless nor stable.  Here the
rows are range-partitioned and sorted on the natural key (a tie-breaker column
spreads a hot key or a block of identical rows over several partitions), the
sorted result is written so its partitions are fixed, each partition is
counted, and every row's key is its partition's running offset plus its
position in the partition's file.  Only one number per partition reaches the
driver; the offsets travel back inside the plan as a literal array.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.session import checkpoint_dir

_TIE = "_kirana_tie"
_PID = "_kirana_pid"

#: Most ranges that rows are sorted into.  A larger scan sorts more rows in each task, on
#: disk where needed, instead of exchanging blocks between every pair of its splits.
MAX_RANGES = 10_000

#: Rows that one range should hold, so that a task's memory doesn't grow with the table.
RANGE_ROWS = 500_000


def sort_spec(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending order with nulls last for plain column names."""
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def sort_ranges(source: DataFrame) -> int:
    """Ranges in which to sort the rows of a plain table scan: one per split, more if a range would exceed ``RANGE_ROWS``.

    Use it on a source table, not on a plan with shuffles, which would run for it.
    A split of compressed columns can hold many times more rows than a task should sort.
    """
    return max(source.rdd.getNumPartitions(), -(-source.count() // RANGE_ROWS))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder as Parquet, one file per partition, so that positions count from its start."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", 0).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    Rows that tie on ``order_by`` get consecutive keys in an unspecified order.
    The key column comes first in the result.  Eager: the sorted rows are
    written to the session's checkpoint folder as Parquet, and one count per partition
    (a list as long as the partition count) comes back to the driver, where
    the running offsets are taken.  The result carries ``row_count`` so
    callers can size joins without counting again.  ``partitions`` is the
    number of sort partitions, normally :func:`sort_ranges` of the source; it is
    held to ``MAX_RANGES``.
    """
    spec = sort_spec(order_by)
    # Ranges sized by the source follow the input; without them, fall back to the session's shuffle width.
    spark = df.sparkSession
    parts = min(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES)
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    ordered = tagged.repartitionByRange(parts, *spec, F.col(_TIE)).sortWithinPartitions(*spec, F.col(_TIE))
    fixed = stored(ordered.select(*[F.col(c) for c in df.columns], F.spark_partition_id().alias(_PID)))

    sizes = dict(fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=0) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col(_PID) + 1)
    key_col = (F.lit(start).cast("long") + offset + F.col("_metadata.row_index")).alias(key)
    keyed = fixed.select(key_col, *[F.col(c) for c in df.columns])
    keyed.row_count = running
    return keyed


def known_rows(df: DataFrame) -> int | None:
    """Row count recorded by :func:`assign_keys`, if ``df`` came straight from it."""
    return getattr(df, "row_count", None)


def next_key_start(df: DataFrame, key: str) -> int:
    """One above the highest existing key (1 for an empty table)."""
    top = df.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1
