"""Members keep their keys from load to load, and reports run on written stars."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import customer, product, sale, staging, store
from tests.conftest import assert_same_rows, rows_of, sample

from kirana.jobs import warehouse as jobs
from kirana.jobs.members import new_members
from kirana.operators.star import LenientStar
from kirana.plans import analytics, reports, views
from kirana.sources.staging import read_staging
from kirana.streaming import loads as streams

REPORTS = [
    analytics.category_quarter_revenue, analytics.store_region_rank, analytics.loyalty_segments,
    analytics.promotion_effectiveness, analytics.category_affinity, analytics.festival_uplift,
    analytics.fact_quality_scorecard, analytics.executive_kpis, analytics.top_stores,
    analytics.price_band_category, reports.report_quality, reports.dash_yearly, reports.dash_promotion,
    views.v_daily_sales, views.v_category_performance, views.v_store_performance,
]


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def built(spark):
    """A default build of the smallest sample, with the star it was built from."""
    st, out = read_staging(spark, sample("sf0.001")), _scratch()
    jobs.warehouse_build(spark, st, out)
    return LenientStar(st), jobs.read_star(spark, out)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_a_written_star_gives_the_same_report(built, report):
    from_staging, loaded = built
    assert_same_rows(rows_of(report(loaded)), rows_of(report(from_staging)))


def _days(n):
    return dt.date(2024, 3, n)


def _owners(spark, out):
    sold = jobs.read_star(spark, out).sales(customer=["customer_id", "loyalty_tier"])
    return {r.sale_date.day: (r.customer_id, r.loyalty_tier) for r in sold.collect()}


def test_a_sale_keeps_its_customer_when_others_arrive(spark):
    out, items, shops = _scratch(), [product(1)], [store(1)]
    early = [sale(1, _days(1), 20, 1, 1), sale(2, _days(2), 99, 1, 1)]
    people = [customer(20), customer(30)]
    jobs.incremental_sales_load(spark, staging(spark, early, people, items, shops), out)
    # Customer 10 sorts before those known; 20 is exported again with another tier; 30 is gone.
    people = [customer(10), customer(20), customer(20, tier="Gold", load=_days(3))]
    late = [sale(3, _days(5), 10, 1, 1), sale(4, _days(6), 20, 1, 1), sale(5, _days(7), None, 1, 1)]
    jobs.incremental_sales_load(spark, staging(spark, early + late, people, items, shops), out)
    assert _owners(spark, out) == {
        1: (20, "Silver"), 2: (20, "Silver"), 5: (10, "Silver"), 6: (20, "Gold"), 7: (20, "Silver")}
    members = jobs.read_star(spark, out).tables["dim_customer"]
    assert sorted(r.customer_key for r in members.collect()) == [1, 2, 3, 4]


def test_a_customer_goes_back_to_an_earlier_tier(spark):
    out, sold = _scratch(), []
    # Staging holds the latest export only.
    for day, tier in ((1, "Silver"), (2, "Gold"), (3, "Silver"), (4, "Silver")):
        sold.append(sale(day, _days(day), 20, 1, 1))
        st = staging(spark, sold, [customer(20, tier=tier, load=_days(day))], [product(1)], [store(1)])
        jobs.incremental_sales_load(spark, st, out)
    assert {day: tier for day, (_, tier) in _owners(spark, out).items()} == {1: "Silver", 2: "Gold", 3: "Silver", 4: "Silver"}
    assert jobs.read_star(spark, out).tables["dim_customer"].count() == 3


def test_a_restarted_stream_keeps_the_customers_of_earlier_sales(spark):
    out, landing = _scratch(), _scratch()
    items, shops = [product(1)], [store(1)]
    for people, sold in [([customer(20)], sale(1, _days(1), 20, 1, 1)),
                         ([customer(10), customer(20)], sale(2, _days(2), 10, 1, 1))]:
        st = staging(spark, [sold], people, items, shops)
        st.sales.write.mode("append").parquet(landing)
        loaded = streams.stream_fact_load(st, landing, out, f"{out}/_checkpoint")
    assert {r.sale_date.day: r.customer_key for r in loaded.collect()} == {1: 1, 2: 2}


def test_new_members_counts_repeated_and_null_rows(spark):
    schema = "k long, id long, name string"
    stored = spark.createDataFrame([(1, 5, "a"), (2, None, None)], schema)
    fresh = spark.createDataFrame([(1, 4, "z"), (2, 5, "a"), (3, 5, "a"), (4, None, None), (5, None, None)], schema)
    found = new_members(fresh, stored, "k").orderBy("k").collect()
    assert [tuple(r) for r in found] == [(3, 4, "z"), (4, 5, "a"), (5, None, None)]
    assert new_members(stored, fresh.where(F.col("id") != 4).union(stored), "k").count() == 0
