"""Type-2 history of the customer dimension from the loyalty-tier change feed.

Rules (per customer id present in the dimension; other ids are ignored):

* a change delivered twice (same ``seq``) counts once; of several changes on
  one day only the highest ``seq`` counts;
* a change dated on or before the current version's ``scd_start_date`` is
  rejected (and counted);
* a change equal to the current tier (null is a value) does nothing;
* otherwise the current version closes on the change date and a new version
  opens on it, with the new tier and every other column copied.  Intervals
  are half-open; existing keys stay; new versions get keys above the highest
  existing key.

The current version of an id is its highest-key row.  Applying the same
changes again changes nothing, because every change is then dated on or
before the newest version's start.

Scale: the feed is first reduced to one row per customer and day with a
partially aggregated group-by, so the per-customer window that orders changes
holds at most one row per calendar day, however hot the customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana import schemas
from kirana.operators.dimensions import OPEN_END
from kirana.operators.keys import assign_keys, next_key_start
from kirana.operators.lookup import fits_broadcast, sized_join
from kirana.session import reliable_checkpoint

DIM_COLUMNS = schemas.column_names(schemas.DIM_CUSTOMER)
_ATTRS = [c for c in DIM_COLUMNS if c not in ("customer_key", "customer_id")]


def _open_end() -> Column:
    return F.lit(str(OPEN_END)).cast("date")


@dataclass
class Scd2Result:
    dimension: DataFrame
    rejected: DataFrame  # one row: rejected_changes


def current_versions(dim: DataFrame) -> DataFrame:
    """One row per non-null customer id: its highest-key row, columns prefixed ``cur_``."""
    best = F.max(F.struct(F.col("customer_key"), *[F.col(c) for c in _ATTRS])).alias("_cur")
    return (
        dim.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(best)
        .select(
            F.col("customer_id").alias("cur_customer_id"),
            F.col("_cur.customer_key").alias("cur_customer_key"),
            *[F.col(f"_cur.{c}").alias(f"cur_{c}") for c in _ATTRS],
        )
    )


def daily_changes(changes: DataFrame) -> DataFrame:
    """One change per customer and day: the highest seq of that day (copies collapse)."""
    return (
        changes.where(F.col("customer_id").isNotNull() & F.col("effective_date").isNotNull())
        .groupBy("customer_id", "effective_date")
        .agg(F.max_by(F.struct("loyalty_tier"), F.col("seq")).alias("_t"))
        .select("customer_id", "effective_date", F.col("_t.loyalty_tier").alias("new_tier"))
    )


def _accepted_versions(dim: DataFrame, changes: DataFrame):
    """Changes matched to current versions, split into kept new versions and rejects."""
    cur = current_versions(dim)
    day = daily_changes(changes)
    matched = sized_join(day, cur, "customer_id", "cur_customer_id", "inner")
    rejected_cond = F.col("effective_date") <= F.col("cur_scd_start_date")
    rejected = matched.where(F.coalesce(rejected_cond, F.lit(False)))
    accepted = matched.where(~F.coalesce(rejected_cond, F.lit(False)))

    by_date = Window.partitionBy("customer_id").orderBy("effective_date")
    prev = F.coalesce(
        F.lag(F.struct(F.col("new_tier").alias("t"))).over(by_date),
        F.struct(F.col("cur_loyalty_tier").alias("t")),
    )["t"]
    kept = (
        accepted.withColumn("_prev_tier", prev)
        .where(~F.col("new_tier").eqNullSafe(F.col("_prev_tier")))
        .drop("_prev_tier")
    )
    nxt = F.lead("effective_date").over(by_date)
    versions = kept.select(
        "*",
        F.coalesce(nxt, _open_end()).alias("_end"),
        F.when(nxt.isNull(), 1).otherwise(0).alias("_is_current"),
    )
    return versions, rejected


def scd2_apply(dim: DataFrame, changes: DataFrame) -> Scd2Result:
    """Apply the change feed to a customer dimension as type-2 history."""
    dim = dim.select(*DIM_COLUMNS)
    versions, rejected = _accepted_versions(dim, changes)
    versions = reliable_checkpoint(versions)

    closers = versions.groupBy(F.col("cur_customer_key").alias("_close_key")).agg(
        F.min("effective_date").alias("_close_date")
    )
    closed = sized_join(dim, closers, "customer_key", "_close_key", "left")
    is_closed = F.col("_close_key").isNotNull()
    old_rows = closed.select(
        *[
            F.when(is_closed, F.col("_close_date")).otherwise(F.col(c)).alias(c) if c == "scd_end_date"
            else F.when(is_closed, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in DIM_COLUMNS
        ]
    )

    new_rows = versions.select(
        F.col("customer_id"),
        *[
            F.col("new_tier").alias(c) if c == "loyalty_tier"
            else F.col("effective_date").alias(c) if c == "scd_start_date"
            else F.col("_end").alias(c) if c == "scd_end_date"
            else F.col("_is_current").alias(c) if c == "is_current"
            else F.col(f"cur_{c}").alias(c)
            for c in _ATTRS
        ],
    )
    start = next_key_start(dim, "customer_key")
    keyed_new = assign_keys(new_rows, ["customer_id", "scd_start_date"], "customer_key", start=start)
    out = old_rows.unionByName(keyed_new.select(*DIM_COLUMNS))
    rejected_count = rejected.agg(F.count(F.lit(1)).alias("rejected_changes"))
    return Scd2Result(out, rejected_count)


def versions_for_lookup(base: DataFrame, applied: DataFrame) -> DataFrame:
    """Versions a sale can be credited to: one chain per customer id.

    ``base`` is the dimension before the changes.  An id's chain starts at its
    highest-key base row and continues with every version added for the id
    (their keys are all higher).  ``valid_from`` is null for the chain's first
    version, which is taken as valid from the beginning of time.
    """
    base_keys = base.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("_b_id")
    ).agg(F.max("customer_key").alias("_base_key"))
    chain = sized_join(
        applied.where(F.col("customer_id").isNotNull()), base_keys, "customer_id", "_b_id", "inner"
    ).where(F.col("customer_key") >= F.col("_base_key"))
    return chain.select(
        *DIM_COLUMNS,
        F.when(F.col("customer_key") == F.col("_base_key"), F.lit(None).cast("date"))
        .otherwise(F.col("scd_start_date"))
        .alias("valid_from"),
    )


def credit_versions(
    sales: DataFrame, versions: DataFrame, default: dict, attrs: dict[str, str] | None = None
) -> DataFrame:
    """Give each sale the customer version valid on its sale date.

    A sale matches the version of its id with ``valid_from <= sale_date <
    scd_end_date``; a null date takes the current version; an unknown or null
    id takes key 1 with the attributes in ``default``.  ``attrs`` maps version
    columns to output names.
    """
    attrs = attrs or {}
    v = versions.select(
        F.col("customer_id").alias("_v_id"),
        F.col("customer_key").alias("_v_key"),
        F.col("valid_from").alias("_v_from"),
        F.col("scd_end_date").alias("_v_to"),
        F.col("is_current").alias("_v_cur"),
        *[F.col(c).alias(f"_v_{c}") for c in attrs],
    )
    d = F.col("sale_date")
    in_range = (
        (d.isNull() & (F.col("_v_cur") == 1))
        | (d.isNotNull() & (F.col("_v_from").isNull() | (F.col("_v_from") <= d)) & (d < F.col("_v_to")))
    )
    if fits_broadcast(v):
        joined = sales.join(F.broadcast(v), (F.col("src_customer_id") == F.col("_v_id")) & in_range, "left")
    else:
        # Null ids never match: spread them by a salt instead of one hash bucket.
        left = sales.withColumn("_v_salt", F.when(F.col("src_customer_id").isNull(),
                                                  F.pmod(F.spark_partition_id(), F.lit(64))).otherwise(F.lit(0)))
        right = v.withColumn("_v_salt_r", F.pmod(F.xxhash64("_v_id"), F.lit(1)).cast("int"))
        cond = (F.col("src_customer_id") == F.col("_v_id")) & (F.col("_v_salt") == F.col("_v_salt_r")) & in_range
        joined = left.join(right, cond, "left").drop("_v_salt", "_v_salt_r")
    matched = F.col("_v_key").isNotNull()
    types = {f.name: f.dataType for f in versions.schema.fields}
    extra = [F.when(matched, F.col("_v_key")).otherwise(F.lit(1)).cast("long").alias("customer_key")]
    for c, out in attrs.items():
        extra.append(
            F.when(matched, F.col(f"_v_{c}")).otherwise(F.lit(default.get(c)).cast(types[c])).alias(out)
        )
    keep = [c for c in sales.columns if c != "customer_key" and c not in attrs.values()]
    return joined.select(*keep, *extra)


def scd_history(applied: DataFrame) -> DataFrame:
    """Every version with its validity, and how many versions its customer has.

    Version counts come from a partially aggregated group-by joined back on a
    null-safe id, so all null ids count as one customer.
    """
    counts = applied.groupBy(F.col("customer_id").alias("_c_id")).agg(
        F.count(F.lit(1)).alias("version_count")
    )
    joined = applied.join(counts, applied["customer_id"].eqNullSafe(counts["_c_id"]), "inner")
    return joined.select(
        "customer_id", "full_name", "loyalty_tier", "scd_start_date", "scd_end_date", "is_current",
        "version_count",
    ).orderBy(F.col("customer_id").asc_nulls_last(), F.col("scd_start_date").asc_nulls_last())


def scd_audit(applied: DataFrame) -> DataFrame:
    """Per tier: versions, current versions and open-ended versions."""
    return applied.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).alias("customer_versions"),
        F.sum(F.when(F.col("is_current") == 1, 1).otherwise(0)).cast("bigint").alias("current_customers"),
        F.sum(F.when(F.col("scd_end_date") == _open_end(), 1).otherwise(0)).cast("bigint").alias("active_records"),
    ).orderBy(F.col("customer_versions").desc(), F.col("loyalty_tier").asc_nulls_last())


def tier_migration(base: DataFrame, applied: DataFrame) -> DataFrame:
    """Loyalty-tier moves per year: for every version opened by a change, the
    tier it replaced and the tier it brought, counted by the year it opened.

    ``base`` is the dimension before the changes.  Keys rise along a customer's
    chain, whose window holds at most one version per day.
    """
    along = Window.partitionBy("customer_id").orderBy("customer_key")
    steps = versions_for_lookup(base, applied).select(
        "customer_id", "valid_from", F.lag("loyalty_tier").over(along).alias("from_tier"),
        F.col("loyalty_tier").alias("to_tier"),
    ).where(F.col("valid_from").isNotNull())
    return (
        steps.groupBy(F.year("valid_from").cast("int").alias("year"), "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))
        .orderBy("year", F.col("from_tier").asc_nulls_last(), F.col("to_tier").asc_nulls_last())
    )
