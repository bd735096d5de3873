"""Reports give the same rows when every lookup is shuffle-joined instead of broadcast."""

from __future__ import annotations

import pytest

from kirana import queries
from tests.conftest import assert_same_rows, rows_of, sample

NAMES = ["executive_kpis", "category_quarter_revenue", "loyalty_segments", "load_path_comparison",
         "dq_orphans", "tier_revenue_point_in_time"]


@pytest.fixture()
def no_broadcast(spark):
    keys = ["kirana.lookup.broadcastRows", "spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("kirana.lookup.broadcastRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_shuffle_joins_match_broadcast(spark, name, request, capsys):
    root = sample("odd")
    expected = rows_of(getattr(queries, name)(spark, root))
    request.getfixturevalue("no_broadcast")
    df = getattr(queries, name)(spark, root)
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert_same_rows(rows_of(df), expected)


def test_hot_customer_is_split_by_skew_join(spark, no_broadcast, capsys):
    from tests.builders import D, customer, product, sale, staging, store
    from kirana.operators.star import LenientStar
    from kirana.plans import analytics

    # One customer holds most sales (made-up rows); nulls take the salted path.
    sales = [sale(i, D(2021, 1, 1 + i % 28), 7 if i % 3 else None, 1 + i % 5, 1, rev=f"{10 + i % 7}.00",
                  profit="2.00") for i in range(1, 3001)]
    sales += [sale(10_000 + i, D(2021, 2, 1), 100 + i, 1, 1) for i in range(200)]
    customers = [customer(7)] + [customer(100 + i) for i in range(200)]
    st = staging(spark, sales, customers, [product(i) for i in range(1, 6)], [store(1)])
    saved = {k: spark.conf.get(k, None) for k in (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = analytics.executive_kpis(LenientStar(st))
        got = df.collect()[0]
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got.total_transactions == 3200
    # 201 known customers; null ids take key 1, which is customer 7's only row.
    assert got.unique_customers == 201
    assert "skew=true" in plan
