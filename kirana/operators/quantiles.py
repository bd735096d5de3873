"""Exact quantiles of groups of any size.

Sorting a group, or collecting its values, puts it into one task.  Here values are counted
in ranges: the counts say in which range a rank lies, and only that range is counted again in
finer ones, until ranges are single values.  No task sees more of a group than ``RANGES``
counts, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import reliable_checkpoint

#: A range is cut into ``2 ** BITS`` finer ones at a time.
BITS = 12
RANGES = 1 << BITS
_FIRST = 48


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & a[c].eqNullSafe(b[f"_{c}"])
    return condition


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """The quantiles of the whole-number column ``value`` in each group of ``keys``.

    Returns ``keys`` and ``quantiles``, an array of doubles in the order of ``shares`` (0 to 1), each
    interpolated linearly between the two nearest ranks.  Null values don't count, and a group
    without others is missing.  Null keys are a group.  Values must lie within 2**59 of zero.
    """
    names = [f"k{i}" for i in range(len(keys))]
    values = rows.where(F.col(value).isNotNull()).select(*(F.col(k).alias(n) for k, n in zip(keys, names)), F.col(value).cast("long").alias("value"))
    counted = reliable_checkpoint(values.groupBy(*names, "value").agg(F.count("*").alias("n")))
    # The ranks on either side of each quantile, counted from 0.
    place = (F.col("size") - 1) * F.element_at(F.array(*map(F.lit, map(float, shares))), F.col("share") + 1)
    sides = F.explode(F.array(F.floor(place), F.ceil(place)))
    sought = (
        counted.groupBy(*names).agg(F.sum("n").alias("size"))
        .withColumn("share", F.explode(F.array(*map(F.lit, range(len(shares))))))
        .select(*names, "share", place.alias("place"), sides.alias("rank"))
    )
    ranks = reliable_checkpoint(sought.distinct())
    # All values share the range 0 or -1 at first.  ``before`` counts the values below the range.
    found = ranks.select(*names, "rank").distinct().withColumn("range", F.lit(None).cast("long")).withColumn("before", F.lit(0).cast("long"))
    for shift in range(_FIRST, -1, -BITS):
        found = reliable_checkpoint(_finer(counted, found, names, shift))
    both = ranks.join(found.select(*(F.col(n).alias(f"_{n}") for n in names), F.col("rank").alias("_rank"), F.col("range").alias("value")),
                      F.expr("rank = _rank") & _null_safe(names))
    low, high = F.min("value"), F.max("value")
    between = F.first("place") - F.floor(F.first("place"))
    each = both.groupBy(*names, "share").agg((low + (high - low) * between).alias("quantile"))
    ordered = F.array_sort(F.collect_list(F.struct("share", "quantile")))
    return each.groupBy(*names).agg(F.transform(ordered, lambda q: q["quantile"]).alias("quantiles")).select(
        *(F.col(n).alias(k) for k, n in zip(keys, names)), "quantiles")


def _null_safe(names: Sequence[str]) -> Column:
    condition = F.lit(True)
    for n in names:
        condition = condition & F.col(n).eqNullSafe(F.col(f"_{n}"))
    return condition


def _finer(counted: DataFrame, found: DataFrame, names: Sequence[str], shift: int) -> DataFrame:
    """Find the range of ``2 ** shift`` values in which each rank lies, within the range known so far."""
    whole = F.shiftright("value", min(shift + BITS, 63)) if shift < _FIRST else F.lit(None).cast("long")
    ranges = found.select(*(F.col(n).alias(f"_{n}") for n in names), F.col("range").alias("_range")).distinct()
    held = counted.withColumn("range", whole).join(ranges, F.col("range").eqNullSafe(F.col("_range")) & _null_safe(names), "left_semi")
    counts = held.groupBy(*names, "range", F.shiftright("value", shift).alias("finer")).agg(F.sum("n").alias("n"))
    below = F.sum("n").over(Window.partitionBy(*names, "range").orderBy("finer").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("below", F.coalesce(below, F.lit(0)))
    renamed = counts.select(*(F.col(n).alias(f"_{n}") for n in names), F.col("range").alias("_range"), "finer", "n", "below")
    joined = found.join(renamed, F.col("range").eqNullSafe(F.col("_range")) & _null_safe(names))
    inside = (F.col("rank") >= F.col("before") + F.col("below")) & (F.col("rank") < F.col("before") + F.col("below") + F.col("n"))
    return joined.where(inside).select(*names, "rank", F.col("finer").alias("range"), (F.col("before") + F.col("below")).alias("before"))
