"""Surrogate keys and type-2 history on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kirana.operators import keys, scd
from kirana.operators.dimensions import dim_customer_snapshot
from kirana.operators.keys import assign_keys
from kirana.operators.star import LenientStar
from tests.builders import D, customer, product, sale, staging, store, table


def test_keys_are_gapless_ordered_and_split_independent(spark):
    # One hot id holding most rows, nulls, and repeated identical rows.
    rows = [(7, i % 3) for i in range(300)] + [(None, 1)] * 5 + [(i, 0) for i in range(50)] + [(3, 2)] * 4
    df = spark.createDataFrame(rows, "id long, v long")
    results = []
    for parts in (1, 7, 16):
        keyed = assign_keys(df.repartition(parts), ["id", "v"], "k")
        got = [(r.k, r.id, r.v) for r in keyed.orderBy("k").collect()]
        results.append(got)
    first = results[0]
    assert [k for k, _, _ in first] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert [(i, v) for _, i, v in first] == expected
    assert all(r == first for r in results[1:])


def test_keys_start_offset_and_empty_input(spark):
    df = spark.createDataFrame([(5,), (1,)], "id long")
    assert [r.k for r in assign_keys(df, ["id"], "k", start=10).orderBy("k").collect()] == [10, 11]
    empty = spark.createDataFrame([], "id long")
    assert assign_keys(empty, ["id"], "k").count() == 0


def test_ranges_follow_the_rows_not_only_the_splits(spark, monkeypatch):
    monkeypatch.setattr(keys, "RANGE_ROWS", 10)
    source = spark.range(0, 195, 1, 2)
    assert keys.sort_ranges(source) == 20
    keyed = assign_keys(source, ["id"], "k", partitions=keys.sort_ranges(source))
    assert [(r.k, r.id) for r in keyed.orderBy("k").collect()] == [(i + 1, i) for i in range(195)]
    # The fixed copy is a compressed table, one file per range.
    assert 10 <= len(keyed.inputFiles()) <= 20


def _base(spark):
    customers = [
        customer(1, tier="Silver", reg=D(2020, 1, 1)),
        customer(2, tier="Gold", reg=D(2020, 1, 1)),
        customer(3, tier=None, reg=D(2021, 6, 1)),
    ]
    return dim_customer_snapshot(table(spark, "stg_customers", customers))


def _changes(spark, rows):
    return table(spark, "customer_changes", [
        {"customer_id": c, "effective_date": d, "seq": s, "loyalty_tier": t} for c, d, s, t in rows
    ])


CHANGES = [
    (1, D(2021, 1, 1), 1, "Gold"),
    (1, D(2021, 1, 1), 1, "Gold"),        # delivered twice
    (1, D(2022, 1, 1), 2, "Gold"),        # repeats the current tier: nothing
    (1, D(2023, 1, 1), 3, "Silver"),
    (1, D(2023, 1, 1), 4, "Platinum"),    # same day, higher seq wins
    (2, D(2019, 5, 1), 5, "Bronze"),      # before registration: rejected
    (3, D(2022, 1, 1), 6, None),          # null equals the current null tier
    (3, D(2022, 2, 1), 7, "Bronze"),
    (99, D(2022, 1, 1), 8, "Gold"),       # unknown customer: ignored
]


def test_scd2_apply_history(spark):
    res = scd.scd2_apply(_base(spark), _changes(spark, CHANGES))
    rows = sorted(
        ((r.customer_id, r.loyalty_tier, r.scd_start_date, r.scd_end_date, r.is_current)
         for r in res.dimension.collect()),
        key=lambda r: (r[0], r[2]),
    )
    open_end = dt.date(9999, 12, 31)
    assert rows == sorted([
        (1, "Silver", D(2020, 1, 1), D(2021, 1, 1), 0),
        (1, "Gold", D(2021, 1, 1), D(2023, 1, 1), 0),
        (1, "Platinum", D(2023, 1, 1), open_end, 1),
        (2, "Gold", D(2020, 1, 1), open_end, 1),
        (3, None, D(2021, 6, 1), D(2022, 2, 1), 0),
        (3, "Bronze", D(2022, 2, 1), open_end, 1),
    ], key=lambda r: (r[0], r[2]))
    assert res.rejected.first().rejected_changes == 1
    keys = [r.customer_key for r in res.dimension.collect()]
    assert sorted(keys) == list(range(1, 7))


def test_scd2_apply_is_idempotent_and_keeps_one_current(spark):
    changes = _changes(spark, CHANGES)
    once = scd.scd2_apply(_base(spark), changes).dimension
    twice = scd.scd2_apply(once, changes).dimension
    def canon(df):
        return sorted(map(tuple, df.collect()), key=lambda r: (r[0], str(r)))

    assert canon(once) == canon(twice)
    per_customer = twice.groupBy("customer_id").agg(F.sum("is_current").alias("c")).collect()
    assert all(r.c == 1 for r in per_customer)


def test_point_in_time_crediting(spark):
    base = _base(spark)
    applied = scd.scd2_apply(base, _changes(spark, CHANGES)).dimension
    versions = scd.versions_for_lookup(base, applied)
    sales = spark.createDataFrame(
        [(1, D(2019, 1, 1)), (1, D(2021, 6, 1)), (1, D(2023, 1, 1)), (1, None), (42, D(2021, 1, 1)),
         (None, D(2021, 1, 1))],
        "src_customer_id long, sale_date date",
    )
    default = {"loyalty_tier": "DEFAULT"}
    out = scd.credit_versions(sales, versions, default, {"loyalty_tier": "tier"})
    got = sorted((r.src_customer_id or 0, str(r.sale_date), r.tier) for r in out.collect())
    assert got == sorted([
        (1, "2019-01-01", "Silver"),    # before the first version: the first version
        (1, "2021-06-01", "Gold"),
        (1, "2023-01-01", "Platinum"),  # half-open: the new version starts that day
        (1, "None", "Platinum"),        # null date: the current version
        (42, "2021-01-01", "DEFAULT"),  # unknown id: key 1's attributes
        (0, "2021-01-01", "DEFAULT"),
    ])


def test_day_by_day_replay_equals_one_pass(spark, tmp_path):
    from kirana.jobs.history import replay_days

    changes = _changes(spark, CHANGES)
    out = str(tmp_path / "replay")
    replayed = replay_days(spark, _base(spark), changes, out)
    at_once = scd.scd2_apply(_base(spark), changes).dimension

    def shown(df):
        cols = [c for c in df.columns if c != "customer_key"]
        return sorted(map(tuple, df.select(*cols).collect()), key=str)

    assert shown(replayed) == shown(at_once)
    # A rerun resumes from the committed days and changes nothing.
    again = replay_days(spark, _base(spark), changes, out)
    assert shown(again) == shown(at_once)
    per_customer = again.groupBy("customer_id").agg(F.sum("is_current").alias("c")).collect()
    assert all(r.c == 1 for r in per_customer)
    # Several change days per committed step give the same history.
    stepped = replay_days(spark, _base(spark), changes, str(tmp_path / "stepped"), days_per_step=2)
    assert shown(stepped) == shown(at_once)


def test_distributed_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from kirana.operators.ranking import rank_desc

    rows = [("a" if i % 3 else None, float(i % 7) if i % 11 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "grp string, v double").repartition(5)
    ranked = rank_desc(df, ["grp"], "v", "r")
    got = sorted((r.grp or "", -1.0 if r.v is None else r.v, r.r) for r in ranked.collect())
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())
    expected = sorted((r.grp or "", -1.0 if r.v is None else r.v, r.r)
                      for r in df.select("grp", "v", F.rank().over(w).alias("r")).collect())
    assert got == expected
    positions = [r._rank_pos for r in ranked.orderBy("_rank_pos").collect()]
    assert positions == list(range(1, len(rows) + 1))


def test_point_in_time_without_changes_equals_current_keys(spark):
    import os

    from kirana.operators.star import LenientStar
    from kirana.sources.staging import read_staging

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    star = LenientStar(read_staging(spark, root))
    no_changes = _changes(spark, [])
    applied = scd.scd2_apply(star.dim_customer, no_changes).dimension
    versions = scd.versions_for_lookup(star.dim_customer, applied)
    credited = scd.credit_versions(star.sales(keys=["product", "store", "promotion"]), versions, {})
    current = star.sales(keys=["customer"])
    cols = ["src_txn_id", "sale_date", "src_customer_id", "gross_revenue", "customer_key"]
    assert sorted(map(tuple, credited.select(*cols).collect()), key=str) == \
        sorted(map(tuple, current.select(*cols).collect()), key=str)


def test_moves_start_from_the_latest_export_of_a_customer(spark):
    # Customer 1 was exported twice; the later export is Gold from an earlier date.
    people = [customer(1, "Silver", reg=D(2020, 1, 1), load=D(2020, 1, 2)),
              customer(1, "Gold", reg=D(2019, 1, 1), load=D(2020, 6, 1))]
    change = {"customer_id": 1, "effective_date": D(2021, 3, 1), "seq": 1, "loyalty_tier": "Platinum"}
    st = staging(spark, [sale(1, D(2021, 1, 1), 1, 1, 1)], people, [product(1)], [store(1)], [change])
    base = LenientStar(st).dim_customer
    moves = scd.tier_migration(base, scd.scd2_apply(base, st.changes).dimension).collect()
    assert [tuple(r) for r in moves] == [(2021, "Gold", "Platinum", 1, 1)]
