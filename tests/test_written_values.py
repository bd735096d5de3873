"""Whole results of jobs on a few sales, written out by hand.  All rows are made up."""

import tempfile
from decimal import Decimal

from kirana import queries
from kirana.jobs import warehouse as jobs
from kirana.operators.facts import StrictStar
from kirana.plans import analytics
from tests.builders import PROMOTIONS, REGIONS, D, customer, product, sale, staging, store, table


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


SALES = [
    sale(1, D(2021, 5, 1), 1, 1, 1, rev="100.00", profit="40.00"),
    sale(2, D(2021, 6, 1), 1, 1, 1, promo="Big Sale", rev="3.00", profit="1.00"),
    sale(3, D(2021, 6, 2), 2, 1, 1),  # an inactive customer
    sale(4, D(2021, 6, 3), 1, 9, 1),  # an unknown product
    sale(5, D(2021, 6, 4), 1, 1, 1, rev="0.00", profit="0.00"),
    sale(6, None, 1, 1, 1),
    sale(7, D(2021, 6, 5), 1, 1, 1, promo="big sale"),  # no such promotion
]


def _staging(spark, sales=SALES):
    return staging(spark, sales, [customer(1), customer(2, active=0)], [product(1)], [store(1)])


def test_strict_fact(spark):
    found = StrictStar(_staging(spark), D(2025, 1, 1)).fact.orderBy("sales_key").collect()
    money = Decimal
    assert [tuple(r) for r in found] == [
        (1, 20210501, 1, 1, 1, 1, D(2021, 5, 1), "10:00:00", "Cash", "In-Store", 1, money("100.00"), money("0.00"), money("100.00"),
         money("60.00"), money("40.00"), money("40.00"), 0, "BATCH_2021-05", D(2025, 1, 1)),
        (2, 20210601, 1, 1, 1, 2, D(2021, 6, 1), "10:00:00", "Cash", "In-Store", 1, money("3.00"), money("0.00"), money("3.00"),
         money("2.00"), money("1.00"), money("33.33"), 0, "BATCH_2021-06", D(2025, 1, 1)),
    ]


def test_audit_rows(spark):
    log = _scratch()
    row = jobs.etl_audit_row(spark, _staging(spark), log, D(2025, 1, 1)).first()
    assert (row.batch_id, row.table_name, row.run_date) == ("BATCH_2025-01-01", "fact_sales", D(2025, 1, 1))
    assert (row.records_extracted, row.records_loaded, row.records_rejected, row.status) == (7, 2, 5, "SUCCESS")
    jobs.etl_audit_row(spark, _staging(spark, SALES[2:]), log, D(2025, 1, 2))
    logged = spark.read.parquet(f"{log}/etl_audit_log").orderBy("run_date").collect()
    assert [(r.records_loaded, r.status) for r in logged] == [(2, "SUCCESS"), (0, "FAILED")]


def _folder(spark, sales, changes):
    root = _scratch()
    tables = {
        "stg_sales": sales, "stg_customers": [customer(1, reg=D(2019, 1, 1)), customer(2, tier="Gold", reg=D(2019, 1, 1))], "stg_products": [product(1)],
        "stg_stores": [store(1)], "promotions": PROMOTIONS, "region_map": REGIONS,
        "customer_changes": [dict(zip(("customer_id", "effective_date", "seq", "loyalty_tier"), c)) for c in changes],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{root}/{name}.parquet")
    return root


CHANGES = [(1, D(2021, 6, 1), 1, "Gold"), (1, D(2022, 1, 1), 2, "Silver"), (9, D(2021, 1, 1), 3, "Gold")]


def test_sales_credited_to_versions(spark):
    sales = [sale(1, D(2021, 5, 31), 1, 1, 1), sale(2, D(2021, 6, 1), 1, 1, 1), sale(3, D(2022, 1, 1), 1, 1, 1), sale(4, None, 1, 1, 1),
             sale(5, D(2021, 7, 1), 2, 1, 1), sale(6, D(2021, 7, 1), 77, 1, 1), sale(7, D(2018, 1, 1), 1, 1, 1)]
    found = queries.scd2_lookup(spark, _folder(spark, sales, CHANGES))
    # Keys 1 and 2 are the staged customers; 3 and 4 the later versions of the first.
    assert {r.sales_key: r.customer_key for r in found.collect()} == {1: 1, 2: 3, 3: 4, 4: 4, 5: 2, 6: 1, 7: 1}


def test_streamed_history_equals_the_batch(spark):
    root = _folder(spark, SALES, CHANGES)
    streamed = queries.stream_customer_history(spark, root)
    batch = queries.scd2_apply(spark, root)
    assert sorted(map(tuple, streamed.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    assert [r.loyalty_tier for r in batch.orderBy("customer_key").collect()] == ["Silver", "Gold", "Gold", "Silver"]


def test_late_arrivals(spark):
    sales = [sale(1, D(2021, 5, 1), 1, 1, 1, rev="100.00", load=D(2021, 6, 2)), sale(2, D(2021, 5, 31), 1, 1, 1, rev="50.00", load=D(2021, 6, 3)),
             sale(3, D(2021, 6, 1), 1, 1, 1, rev=None, profit=None), sale(4, D(2021, 6, 1), 1, 1, 1, ret=1)]
    found = analytics.late_arrival_impact(table(spark, "stg_sales", sales)).collect()
    assert [tuple(r) for r in found] == [
        ("2021-05", Decimal("100.00"), 1, Decimal("50.00"), Decimal("150.00"), 50.0),
        ("2021-06", Decimal("0.00"), 0, Decimal("0.00"), Decimal("0.00"), None),
    ]
