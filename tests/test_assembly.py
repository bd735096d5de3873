"""Facts whose whole rows are shuffled once."""

from __future__ import annotations

import re

from kirana.operators import keys
from kirana.operators.facts import StrictStar
from kirana.operators.star import LenientStar
from tests.builders import D, customer, product, sale, staging, store


def _staged(spark, folder: str):
    """Made-up sales in several files, with a repeated customer, a null date and unknown members."""
    days = [D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 7), D(2024, 2, 1), D(2024, 3, 1), None]
    sales = [sale(100 - i, days[i % 6], (1, 2, 9, None)[i % 4], 1 + i % 3, 1 + i % 2, rev=f"{i}.00") for i in range(24)]
    made = staging(spark, sales, [customer(1), customer(2), customer(2, tier="Gold")], [product(1), product(2)], [store(1)])
    made.sales.repartition(3).write.parquet(folder)
    return made, made.with_sales(spark.read.parquet(folder))


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_facts_dealt_by_month_have_the_same_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "RANGE_ROWS", 5)
    for staged in _staged(spark, str(tmp_path / "sales")):
        assert _rows(LenientStar(staged).fact_by_month()) == _rows(LenientStar(staged).fact)
        strict = StrictStar(staged, D(2025, 1, 1))
        found, expected = strict.fact_by_month(), strict.fact
        assert found.count() > 0 and _rows(found.drop("sales_key")) == _rows(expected.drop("sales_key"))
        assert sorted(r.sales_key for r in found.collect()) == list(range(1, expected.count() + 1))
    few = staged.with_sales(staged.sales.where("quantity < 0"))
    assert LenientStar(few).fact_by_month().count() == 0


def test_whole_rows_are_shuffled_once_however_large_the_dimensions_are(spark, tmp_path):
    _, staged = _staged(spark, str(tmp_path / "sales"))
    limits = {"kirana.lookup.broadcastRows": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        plan = StrictStar(staged, D(2025, 1, 1)).fact_by_month()._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(re.findall(r"Exchange (?:hash|range|round|shuffle).*\n.*payment_method", plan)) == 1
