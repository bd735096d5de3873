"""Ranks over tables whose row count grows with the data.

``rank()`` over a window without (or with a coarse) partition key sorts every
row in one task.  Here rows are numbered in the desired order with the
distributed key assignment of :mod:`kirana.operators.keys`; a row's rank is
then the position of the first row of its tie group minus the position of the
first row of its partition, plus one.  Both are plain aggregations, joined
back null-safely, so ranks are exact (ties share a rank, gaps follow).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.keys import assign_keys

_POS = "_rank_pos"


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Inner join on ``cols`` where nulls match nulls (``cols`` is never empty)."""
    if not cols:
        raise ValueError("a join needs at least one key column")
    renamed = right.select(*[F.col(c).alias(prefix + c) for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(renamed[prefix + c])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[prefix + c for c in cols])


def rank_desc(
    df: DataFrame, partition_by: Sequence[str], order_col: str, rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: rank by ``order_col`` descending (nulls last) within
    ``partition_by``; ties share a rank.  Also returns the position column
    ``_rank_pos`` (partition ascending, then ``order_col`` descending), which
    gives the rows' order without another sort key."""
    order = [F.col(c).asc_nulls_last() for c in partition_by] + [F.col(order_col).desc_nulls_last()]
    keyed = assign_keys(df, order, _POS, partitions=partitions)
    ties = keyed.groupBy(*partition_by, order_col).agg(F.min(_POS).alias("_tie_pos"))
    starts = keyed.groupBy(*partition_by).agg(F.min(_POS).alias("_part_pos")) if partition_by else None
    out = _null_safe(keyed, ties, [*partition_by, order_col], "_t_")
    if starts is not None:
        out = _null_safe(out, starts, list(partition_by), "_p_")
        first = F.col("_part_pos")
    else:
        first = F.lit(1).cast("long")
    out = out.withColumn(rank_col, (F.col("_tie_pos") - first + 1).cast("int"))
    return out.drop("_tie_pos", "_part_pos")
