"""A written star that later arrivals extend, dimensions and fact in one commit.

A load writes a part of each table and, last of all, its row in the table ``commits``.  Readers
see the parts of committed loads only, so a load that stops halfway leaves neither new members
nor new sales behind.  The commit also says up to which load date each staging table has been
taken; a load starts from there.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.calendar import Calendar
from kirana.jobs.members import MEMBER_KEYS, finished_folders, new_part
from kirana.jobs.warehouse import LAYERS, write_fact
from kirana.operators.dimensions import dim_date
from kirana.operators.keys import assign_keys, next_key_start, sort_ranges
from kirana.operators.loaded import LoadedStar
from kirana.operators.star import FACT_COLUMNS, LenientStar
from kirana.sources.staging import Staging

#: Staging tables that arrive in loads.
ARRIVING = ("sales", "customers", "products", "stores")
#: A load may bring no rows for a table, so their columns are declared.
SCHEMAS = {**LAYERS["dimensions"], **LAYERS["facts"], "commits": ", ".join(f"{t} date" for t in ARRIVING)}


def _committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The parts of ``table`` that belong to committed loads."""
    loads = {os.path.basename(f) for f in finished_folders(spark, os.path.join(root, "commits"))}
    parts = [f for f in finished_folders(spark, os.path.join(root, table)) if os.path.basename(f) in loads]
    return spark.read.schema(SCHEMAS[table]).option("basePath", os.path.join(root, table)).parquet(*parts).drop("load") if parts else None


def read_refreshed(spark: SparkSession, root: str) -> LoadedStar | None:
    """The star after all committed loads, ready for every report, or None before the first one."""
    fact = _committed(spark, root, "fact_sales")
    if fact is None:
        return None
    calendar = Calendar()
    members = {name: _committed(spark, root, name) for name in MEMBER_KEYS}
    return LoadedStar(fact.select(*FACT_COLUMNS), {"dim_date": dim_date(spark, calendar), **members}, calendar)


def refresh_star(spark: SparkSession, staging: Staging, root: str, until: dt.date | None = None) -> DataFrame:
    """Take what has arrived since the last load, up to the day ``until``; returns the whole fact.

    The first load also takes rows without a load date; later ones can't tell them from those that
    are loaded and pass them over.  A new customer, product or store row becomes a further member, numbered above
    those stored in the order of natural id and load date.  New sales take the latest member with their id and
    are numbered above the stored ones.  Stored rows never change.  Promotions are those of the first load.
    One load at a time may write; repeating one adds nothing.
    """
    stored = read_refreshed(spark, root)
    marks = _committed(spark, root, "commits")
    taken = {} if marks is None else marks.agg(*(F.max(t).alias(t) for t in ARRIVING)).first().asDict()
    arrived = {t: _arrived(getattr(staging, t), taken.get(t), until, stored is None) for t in ARRIVING}
    latest = {t: rows.agg(F.count("*"), F.max("etl_load_date")).first() for t, rows in arrived.items()}
    if stored is not None and not any(count for count, _ in latest.values()):
        return stored.fact
    fresh, load = replace(staging, **arrived), new_part()
    members = _extend_members(spark, LenientStar(fresh), stored, latest, root, load)
    star = LenientStar(fresh).with_dimensions(members)
    start = 1 if stored is None else next_key_start(stored.fact, "sales_key")
    ids, whole = star.fact_parts()
    sales = assign_keys(ids, ["src_txn_id"], "sales_key", start=start, partitions=sort_ranges(staging.sales))
    write_fact(whole(sales), os.path.join(root, "fact_sales"), load, by_month=True)
    marks = [tuple(latest[t][1] or taken.get(t) for t in ARRIVING)]
    spark.createDataFrame(marks, SCHEMAS["commits"]).coalesce(1).write.parquet(os.path.join(root, "commits", load))
    return read_refreshed(spark, root).fact


def _arrived(rows: DataFrame, after: dt.date | None, until: dt.date | None, first: bool) -> DataFrame:
    day = F.col("etl_load_date")
    wanted = day.isNotNull()
    if after is not None:
        wanted &= day > F.lit(after)
    if until is not None:
        wanted &= day <= F.lit(until)
    return rows.where(wanted | day.isNull() if first else wanted)


def _extend_members(spark: SparkSession, fresh: LenientStar, stored: LoadedStar | None, latest: dict, root: str, load: str) -> dict[str, DataFrame]:
    """Write the new members of each dimension; returns all members, old and new."""
    sources = {"dim_customer": "customers", "dim_product": "products", "dim_store": "stores"}
    new = [name for name in MEMBER_KEYS if stored is None or name in sources and latest[sources[name]][0]]
    fresh.prepare([name.removeprefix("dim_") for name in new])
    members = {} if stored is None else {name: stored.tables[name] for name in MEMBER_KEYS}
    for name in new:
        rows, key = getattr(fresh, name), MEMBER_KEYS[name]
        if stored is not None:
            highest = next_key_start(members[name], key) - 1
            rows = rows.withColumn(key, F.col(key) + F.lit(highest))
        folder = os.path.join(root, name, load)
        rows.write.parquet(folder)
        rows = spark.read.parquet(folder)
        members[name] = members[name].unionByName(rows) if name in members else rows
    return members
