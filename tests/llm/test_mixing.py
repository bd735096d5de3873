"""Mixing to weights: shares reached, numbers of copies Poisson distributed, repeatable."""

import math
from collections import Counter

from pyspark.sql import functions as F

from kirana.llm import mixing


def corpus(spark, n=20_000):
    source = F.when(F.col("doc_id") % 10 < 7, "web").when(F.col("doc_id") % 10 < 9, "books")
    return spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 99).alias("text")).withColumn("source", source)


def test_reaches_weights_with_poisson_counts(spark):
    docs = corpus(spark)
    got = mixing.mix(docs, weights={"web": 1, "books": 3}).select("doc_id", "source", "copy").collect()
    by_source = Counter(r.source for r in got)
    assert set(by_source) == {"web", "books"}
    assert abs(by_source["books"] / len(got) - 0.75) < 0.02
    assert abs(len(got) / 20_000 - 1) < 0.03
    times = Counter(Counter(r.doc_id for r in got if r.source == "books").values())
    for k in range(1, 8):
        expected = 4_000 * math.exp(-3.75) * 3.75**k / math.factorial(k)
        assert abs(times[k] - expected) < 5 * math.sqrt(expected) + 1
    assert all(r.copy < 40 for r in got)


def test_same_choice_for_any_partitions_and_large_means(spark):
    docs = corpus(spark, 400)
    a = mixing.mix(docs).select("doc_id", "copy").collect()
    b = mixing.mix(docs.repartition(7)).select("doc_id", "copy").collect()
    assert sorted(a) == sorted(b)
    assert a != sorted(a)
    rare = docs.withColumn("source", F.when(F.col("doc_id") == 3, "rare").otherwise("web"))
    times = {r["source"]: r["count"] for r in mixing.mix(rare.union(rare.limit(0)), weights={"rare": 1}).groupBy("source").count().collect()}
    assert set(times) == {"rare"} and abs(times["rare"] - 400) < 120


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 5), (2, "", "a", 6), (2, "", "a", 6), (None, "x", "a", 7)], "doc_id long, text string, source string, copy long")
    got = mixing.mix(docs, evenness=0)
    assert got.columns == ["doc_id", "text", "source", "copy"]
    assert got.count() >= 0
    assert mixing.mix(docs.limit(0)).count() == 0
