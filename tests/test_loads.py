"""Loads, laws and brute-force checks on built rows and the smallest sample."""

from __future__ import annotations

import itertools
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from kirana import queries
from kirana.jobs import warehouse as jobs
from kirana.operators.facts import StrictStar
from kirana.operators.quality import GateFailed
from kirana.operators.star import FACT_COLUMNS, LenientStar
from kirana.plans import analytics, reports
from kirana.sources.staging import MissingColumnError, read_staging, read_table, write_csv
from kirana.streaming import loads as streams
from tests.builders import D, customer, product, sale, staging, store
from tests.conftest import sample


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _fact_tuples(df):
    cols = [c for c in FACT_COLUMNS if c != "sales_key"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_category_affinity_matches_brute_force(spark):
    # Two stores, a few days, categories with padding and a null category.
    products = [product(1, "Pantry"), product(2, "Apparel"), product(3, " Pantry"), product(4, None),
                product(5, "Gadgets")]
    sales = []
    txn = itertools.count(1)
    for st, day, pid, rev in [
        (1, D(2021, 1, 1), 1, "10.00"), (1, D(2021, 1, 1), 2, "5.50"), (1, D(2021, 1, 1), 4, "9.00"),
        (1, D(2021, 1, 2), 1, "3.00"), (1, D(2021, 1, 2), 2, None), (1, D(2021, 1, 2), 5, "1.25"),
        (2, D(2021, 1, 1), 1, "7.00"), (2, D(2021, 1, 1), 2, "2.00"), (2, D(2021, 1, 1), 3, "4.00"),
        (2, D(2021, 1, 3), 5, "8.00"), (2, D(2021, 1, 3), 2, "8.00"), (2, D(2021, 1, 3), 2, "1.00"),
    ]:
        sales.append(sale(next(txn), day, 1, pid, st, rev=rev, profit=None if rev is None else "1.00"))
    sales.append(sale(next(txn), D(2021, 1, 1), 1, 5, 1, rev="50.00", ret=1))  # a return: not net
    st = staging(spark, sales, [customer(1)], products, [store(1), store(2)])
    got = {(r.category_a, r.category_b): (r.co_occurrence_days, r.avg_combined_rev_lac)
           for r in analytics.category_affinity(LenientStar(st)).collect()}

    cat = {1: "Pantry", 2: "Apparel", 3: " Pantry", 4: None, 5: "Gadgets"}
    day_rev = defaultdict(lambda: None)
    seen = set()
    for s in sales:
        if s["return_flag"] != 0:
            continue
        c = cat[s["src_product_id"]]
        if c is None:
            continue
        k = (s["src_store_id"], s["sale_date"], c)
        seen.add(k)
        if s["gross_revenue"] is not None:
            day_rev[k] = (day_rev[k] or Decimal(0)) + s["gross_revenue"]
    by_day = defaultdict(list)
    for (st_, d, c) in seen:
        by_day[(st_, d)].append(c)
    pairs = defaultdict(lambda: [0, Decimal(0), 0])
    for (st_, d), cats in by_day.items():
        for a, b in itertools.combinations(sorted(cats), 2):
            p = pairs[(a, b)]
            p[0] += 1
            ra, rb = day_rev[(st_, d, a)], day_rev[(st_, d, b)]
            if ra is not None and rb is not None:
                p[1] += ra + rb
                p[2] += 1
    expected = {
        k: (n, None if m == 0 else float((s / m / 10000).quantize(Decimal("0.01"), ROUND_HALF_UP)))
        for k, (n, s, m) in pairs.items()
    }
    assert got == expected


def test_monthly_rolling_and_bands_examples(spark):
    # Revenue of 1, 2, 3 and 4 crore from November to February.
    months = [D(2020, 11, 5), D(2020, 12, 5), D(2021, 1, 5), D(2021, 2, 5)]
    sales = [sale(i + 1, d, 1, 1, 1, rev=f"{(i + 1) * 10_000_000}.00", profit="0.00")
             for i, d in enumerate(months)]
    st = staging(spark, sales, [customer(1)], [product(1)], [store(1)])
    star = LenientStar(st)
    rows = [(r.year_month, r.monthly_revenue, r.rolling_3m_avg, r.ytd_revenue)
            for r in analytics.monthly_rolling_revenue(star).collect()]
    assert rows == [("2020-11", 1.0, 1.0, 1.0), ("2020-12", 2.0, 1.5, 3.0),
                    ("2021-01", 3.0, 2.0, 3.0), ("2021-02", 4.0, 3.0, 7.0)]
    monthly = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0)],
                                    "year_month string, revenue_crore double")
    bands = [r.band for r in reports.monthly_revenue_bands(monthly).collect()]
    assert bands == ["red", "red", "yellow", "green"]


def test_strict_rejects_law(spark):
    st = read_staging(spark, sample("odd"))
    # Give every staged row its own id so fact rows can be traced to it; the id
    # plays no part in matching.
    tagged = st.with_sales(st.sales.withColumn("src_txn_id", F.monotonically_increasing_id()))
    tagged = tagged.with_sales(tagged.sales.checkpoint(eager=True))
    star = StrictStar(tagged, D(2025, 1, 1))
    reasons = {r.reason: r.staged_rows for r in star.rejects_by_reason().collect()}
    assert sum(reasons.values()) == st.sales.count()
    yielding = star.fact_rows().select("src_txn_id").distinct().count()
    assert reasons.get("loaded", 0) == yielding


def test_incremental_loads_add_up_to_the_full_fact(spark):
    root = sample("sf0.001")
    st = read_staging(spark, root)
    dates = sorted(r[0] for r in st.sales.select("etl_load_date").distinct().collect() if r[0] is not None)
    cut = dates[len(dates) // 2]
    fact_root = _scratch()
    first = jobs.incremental_sales_load(spark, st.with_sales(st.sales.where(F.col("etl_load_date") <= cut)),
                                        fact_root)
    second = jobs.incremental_sales_load(spark, st, fact_root)
    third = jobs.incremental_sales_load(spark, st, fact_root)
    assert third.count() == 0
    full = LenientStar(st).fact
    together = jobs.read_fact(spark, fact_root)
    assert _fact_tuples(together) == _fact_tuples(full)
    keys = [r.sales_key for r in together.select("sales_key").collect()]
    assert len(keys) == len(set(keys))
    assert first.count() + second.count() == full.count()


def test_csv_ingest_binds_by_name(spark):
    root = sample("sf0.001")
    csv_root = _scratch()
    for name in ("stg_sales", "stg_customers", "stg_products", "stg_stores"):
        df = read_table(spark, root, name)
        write_csv(df.select(*reversed(df.columns)).coalesce(1), os.path.join(csv_root, f"{name}.csv"))
    out = _scratch()
    written = jobs.staging_ingest(spark, csv_root, out, fmt="csv")
    original = read_table(spark, root, "stg_sales")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, original.collect()))
    stores = read_table(spark, csv_root, "stg_stores", "csv", multi_line=False)
    assert sorted(map(str, stores.collect())) == sorted(map(str, read_table(spark, root, "stg_stores").collect()))
    broken = _scratch()
    write_csv(read_table(spark, root, "stg_stores").drop("area_sqft"), os.path.join(broken, "stg_stores.csv"))
    with pytest.raises(MissingColumnError):
        read_table(spark, broken, "stg_stores", fmt="csv")


def test_stream_fact_load_restarts_without_repeats(spark):
    root = sample("sf0.001")
    st = read_staging(spark, root)
    out = _scratch()
    cp = os.path.join(out, "_checkpoint")
    path = os.path.join(root, "stg_sales.parquet")
    first = streams.stream_fact_load(st, path, out, cp)
    again = streams.stream_fact_load(st, path, out, cp)
    assert _fact_tuples(again) == _fact_tuples(LenientStar(st).fact)
    assert first.count() == again.count()
    keys = [r.sales_key for r in again.select("sales_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) > 0


def test_stream_daily_sales_equals_the_view(spark):
    root = sample("sf0.001")
    out = _scratch()
    streamed = streams.stream_daily_sales(read_staging(spark, root), os.path.join(root, "stg_sales.parquet"),
                                          out, os.path.join(out, "_checkpoint"))
    batch = queries.v_daily_sales(spark, root)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_strict_build_stops_at_the_gate(spark):
    # Most revenue values are missing: the null-revenue check fails the gate.
    sales = [sale(i, D(2021, 1, 1), 1, 1, 1, rev=None if i % 2 else "10.00") for i in range(1, 21)]
    st = staging(spark, sales, [customer(1)], [product(1)], [store(1)])
    out = _scratch()
    with pytest.raises(GateFailed):
        jobs.warehouse_build_strict(spark, st, os.path.join(out, "star"), D(2025, 1, 1))
    assert not os.path.exists(os.path.join(out, "star"))


def test_warehouse_build_writes_the_star(spark):
    root = sample("sf0.001")
    st = read_staging(spark, root)
    out = _scratch()
    fact = jobs.warehouse_build(spark, st, out)
    assert fact.count() == st.sales.count()
    keys = sorted(r.sales_key for r in fact.select("sales_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    inventory = {r.table_name: r.row_count for r in spark.read.parquet(os.path.join(out, "table_inventory")).collect()}
    assert inventory["fact_sales"] == st.sales.count()
    assert os.path.isdir(os.path.join(out, "fact_sales"))
    assert any(n.startswith("etl_batch_id=") for n in os.listdir(os.path.join(out, "fact_sales")))


def test_create_warehouse_makes_typed_empty_tables(spark):
    out = _scratch()
    listing = {(r.layer, r.table_name): r.path for r in jobs.create_warehouse(spark, out).collect()}
    assert len(listing) == 11
    fact = spark.read.parquet(listing[("facts", "fact_sales")])
    assert fact.count() == 0 and fact.columns == FACT_COLUMNS
    # Running again leaves existing tables alone.
    assert jobs.create_warehouse(spark, out).count() == 11


def test_warehouse_rebuild_gives_identical_tables(spark):
    root = sample("sf0.001")
    out = _scratch()
    first = sorted(map(tuple, jobs.warehouse_build(spark, read_staging(spark, root), out).collect()))
    dims_first = {n: sorted(map(tuple, spark.read.parquet(os.path.join(out, n)).collect()), key=str)
                  for n in jobs.MEMBER_KEYS}
    second = sorted(map(tuple, jobs.warehouse_build(spark, read_staging(spark, root), out).collect()))
    dims_second = {n: sorted(map(tuple, spark.read.parquet(os.path.join(out, n)).collect()), key=str)
                   for n in jobs.MEMBER_KEYS}
    assert first == second
    assert dims_first == dims_second


def test_strict_rerun_replaces_star_and_appends_audit(spark):
    root = sample("sf0.001")
    out = _scratch()
    first = jobs.warehouse_build_strict(spark, read_staging(spark, root), out, D(2025, 1, 1))
    n_first = first.count()
    second = jobs.warehouse_build_strict(spark, read_staging(spark, root), out, D(2025, 1, 1))
    assert second.count() == n_first
    audit = spark.read.parquet(os.path.join(out, "etl_audit_log")).collect()
    assert len(audit) == 2
    assert all(r.records_loaded == n_first and r.status == "SUCCESS" for r in audit)
    assert all(r.records_extracted - r.records_loaded == r.records_rejected for r in audit)
    constraints = {r.constraint_name: r.violations for r in
                   spark.read.parquet(os.path.join(out, "dq_constraints")).collect()}
    assert len(constraints) == 15 and constraints["pk_sales_key"] == 0
