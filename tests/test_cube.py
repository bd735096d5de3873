"""The sales cube counts customers without copying their rows to every level."""

from __future__ import annotations

from kirana.operators.loaded import LoadedStar
from kirana.operators.star import LenientStar
from kirana.plans import cube
from tests.builders import D, customer, product, sale, staging, store


def test_customers_are_counted_once_at_every_level(spark, monkeypatch, capsys):
    monkeypatch.setattr(cube, "PART_ROWS", 2)
    sales = [
        sale(1, D(2023, 1, 5), 1, 1, 1), sale(2, D(2023, 5, 5), 1, 2, 1), sale(3, D(2024, 1, 5), 1, 1, 1),
        sale(4, D(2023, 1, 6), 2, 1, 1, rev=None), sale(5, D(2023, 1, 7), 2, 1, 1, ret=1),
    ]
    products = [product(1, category="Pantry"), product(2, category=None)]
    star = LenientStar(staging(spark, sales, [customer(1), customer(2)], products, [store(1)]))
    found = cube.sales_cube(LoadedStar(star.fact, star.dimensions()))
    rows = {tuple(r[:9]): tuple(r[9:]) for r in found.collect()}
    assert len({key[:3] for key in rows}) == 27

    def at(time="all", place="all", goods="all", year=None, quarter=None, region=None, category=None):
        transactions, customers, revenue, _ = rows[time, place, goods, year, quarter, region, None, category, None]
        return transactions, customers, int(revenue)

    assert at() == (4, 2, 300)
    assert at("year", year=2023) == (3, 2, 200) and at("year", year=2024) == (1, 1, 100)
    assert at("quarter", year=2023, quarter="Q1") == (2, 2, 100)
    assert at("year", "region", "category", year=2023, region="West") == (1, 1, 100)
    assert at(goods="category", category="Pantry") == (3, 2, 200)
    found.explain()
    assert "Expand" not in capsys.readouterr().out
