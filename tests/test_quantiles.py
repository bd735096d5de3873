"""Exact quantiles against sorted lists.  All values are made up."""

import random

from pyspark.sql import functions as F

from kirana.operators import quantiles


def expected(values, share):
    values = sorted(values)
    place = (len(values) - 1) * share
    low = int(place)
    high = min(low + 1, len(values) - 1)
    return values[low] + (values[high] - values[low]) * (place - low)


def test_quantiles_equal_sorted_lists(spark):
    rng = random.Random(5)
    groups = {
        # One group holds most rows; many of them share a value.
        ("big", 1): [rng.choice([0, 0, 7, rng.randint(-10**13, 10**13), rng.randint(0, 5000)]) for _ in range(20_000)],
        ("ends", None): [-2**59, 2**59 - 1, 2**59 - 1], (None, 1): [1, 2, 3, 10], (None, None): [-1], ("two", 2): [-3, 4],
    }
    rows = [(a, b, v) for (a, b), values in groups.items() for v in values] + [("none", 1, None), ("two", 2, None)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "a string, b int, v long").repartition(6)
    shares = [0, 0.25, 0.5, 0.75, 1]
    found = {(r.a, r.b): r.quantiles for r in quantiles.exact_quantiles(table, ["a", "b"], "v", shares).collect()}
    assert found == {k: [float(expected(v, s)) for s in shares] for k, v in groups.items()}


def test_without_values(spark):
    table = spark.range(3).select(F.lit("a").alias("a"), F.lit(None).cast("long").alias("v"))
    assert quantiles.exact_quantiles(table, ["a"], "v", [0.5]).count() == 0
