"""Later arrivals extend a written star in one commit.  All rows are made up, or those of the odd sample."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kirana.jobs import refresh
from kirana.jobs.refresh import read_refreshed, refresh_star
from kirana.operators.star import FACT_COLUMNS, LenientStar
from kirana.plans import analytics
from kirana.sources.staging import read_staging
from tests.builders import D, customer, product, sale, staging, store
from tests.conftest import sample


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _arrivals(spark):
    people = [customer(20), customer(10, load=D(2024, 3, 9)), customer(20, tier="Gold", load=D(2024, 3, 9))]
    sold = [sale(1, D(2024, 3, 1), 20, 1, 1), sale(2, D(2024, 3, 2), 10, 1, 1), sale(3, None, 20, 1, 1),
            sale(4, D(2024, 3, 9), 10, 1, 1), sale(5, D(2024, 3, 9), 20, 1, 1), sale(6, D(2024, 3, 9), 77, 1, 1)]
    sold[2]["etl_load_date"] = None
    return staging(spark, sold, people, [product(1)], [store(1)])


def test_members_and_sales_keep_their_keys(spark):
    root, staged = _scratch(), _arrivals(spark)
    first = _rows(refresh_star(spark, staged, root, until=D(2024, 3, 5)))
    assert [r[0] for r in first] == [1, 2, 3]
    both = refresh_star(spark, staged, root)
    # Customer 10 was unknown when sale 2 came; 20 has a later row for sale 5 only.
    assert {r.sales_key: r.customer_key for r in both.collect()} == {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 1}
    assert set(first) <= set(_rows(both))
    assert _rows(refresh_star(spark, staged, root)) == _rows(both)
    tiers = {r.loyalty_tier: r.customers for r in analytics.loyalty_segments(read_refreshed(spark, root)).collect()}
    assert tiers == {"Silver": 2, "Gold": 1}


def test_a_load_that_stops_leaves_neither_members_nor_sales(spark, monkeypatch):
    root, staged = _scratch(), _arrivals(spark)
    before = _rows(refresh_star(spark, staged, root, until=D(2024, 3, 5)))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    for step in ("write_fact", "assign_keys"):
        with monkeypatch.context() as patch:
            patch.setattr(refresh, step, stop)
            with pytest.raises(RuntimeError):
                refresh_star(spark, staged, root)
        star = read_refreshed(spark, root)
        assert _rows(star.fact) == before and star.tables["dim_customer"].count() == 1
    assert refresh_star(spark, staged, root).count() == 6


def test_loads_without_sales(spark):
    root, people = _scratch(), [customer(1)]
    assert refresh_star(spark, staging(spark, [], people, [product(1)], [store(1)]), root).count() == 0
    people.append(customer(2, load=D(2024, 3, 1)))
    assert refresh_star(spark, staging(spark, [], people, [product(1)], [store(1)]), root).count() == 0
    sold = [sale(1, D(2024, 3, 1), 2, 1, 1)]
    assert [r.customer_key for r in refresh_star(spark, staging(spark, sold, people, [product(1)], [store(1)]), root).collect()] == [2]


def test_one_load_equals_the_default_star(spark):
    staged, root = read_staging(spark, sample("odd")), _scratch()
    columns = [c for c in FACT_COLUMNS if c != "sales_key"]
    assert _rows(refresh_star(spark, staged, root).select(*columns)) == _rows(LenientStar(staged).fact.select(*columns))


def test_two_loads_have_all_sales(spark):
    staged, root = read_staging(spark, sample("odd")), _scratch()
    days = staged.sales.agg(F.percentile(F.unix_date("etl_load_date"), 0.7)).first()[0]
    cut = spark.range(1).select(F.date_from_unix_date(F.lit(int(days)))).first()[0]
    first = _rows(refresh_star(spark, staged, root, until=cut))
    both = refresh_star(spark, staged, root)
    assert set(first) < set(_rows(both))
    assert sorted(r.sales_key for r in both.collect()) == list(range(1, staged.sales.count() + 1))
    members = read_refreshed(spark, root).tables
    for name, source in (("customer", staged.customers), ("product", staged.products), ("store", staged.stores)):
        keys = sorted(r[0] for r in members[f"dim_{name}"].select(f"{name}_key").collect())
        assert keys == list(range(1, source.count() + 1))
