"""Replaying the loyalty-tier change feed one day at a time.

Each day's changes are applied (with the rules of
:func:`kirana.operators.scd.scd2_apply`) to the dimension the previous day
produced, and every day's dimension is written before the next day starts.
A stopped replay resumes after the last day whose folder was committed
(a write becomes readable only when it completes).  The final
dimension equals applying all changes at once, new keys apart, because the
rules order each customer's changes by date either way.

The list of change days is bounded by the calendar, so it is the only thing
gathered on the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import scd
from kirana.session import is_committed


def _day_path(root: str, day: dt.date) -> str:
    return os.path.join(root, f"day={day.isoformat()}")


def _committed(spark: SparkSession, root: str, day: dt.date) -> DataFrame | None:
    """The day's dimension if its write finished, else None."""
    path = _day_path(root, day)
    return spark.read.parquet(path) if is_committed(spark, path) else None


def replay_days(
    spark: SparkSession, base: DataFrame, changes: DataFrame, out_root: str, days_per_step: int = 1
) -> DataFrame:
    """Apply ``changes`` in ascending change-day order, persisting the dimension
    after every step under ``out_root``; returns the final dimension.

    A step applies ``days_per_step`` consecutive change days (one by default).
    Several days in one step give the same history as one day at a time,
    because the rules order each customer's changes by date; larger steps only
    commit less often.  A stopped run resumes after the last committed step.
    """
    days = [r[0] for r in changes.where(F.col("effective_date").isNotNull())
            .select("effective_date").distinct().orderBy("effective_date").collect()]
    current = base
    for i in range(0, len(days), max(1, days_per_step)):
        step = days[i:i + max(1, days_per_step)]
        done = _committed(spark, out_root, step[-1])
        if done is not None:
            current = done
            continue
        todays = changes.where(F.col("effective_date").between(
            F.lit(step[0].isoformat()).cast("date"), F.lit(step[-1].isoformat()).cast("date")))
        result = scd.scd2_apply(current, todays)
        result.dimension.write.mode("overwrite").parquet(_day_path(out_root, step[-1]))
        current = spark.read.parquet(_day_path(out_root, step[-1]))
    return current.select(*scd.DIM_COLUMNS)
