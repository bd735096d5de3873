"""Toxicity, quality and language models: accuracy on held-out rows, odd texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kirana.llm import language, quality, queries, toxicity


def auc(rows):
    rows = sorted(rows)
    good = sum(y for _, y in rows)
    return (sum(i for i, (_, y) in enumerate(rows, 1) if y) - good * (good + 1) / 2) / (good * (len(rows) - good))


ODD = [(1, None), (2, ""), (3, "\n\n"), (4, "x" * 300_000), (5, "… 😀 ß"), (5, "… 😀 ß")]


def test_quality_on_held_out_rows(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").collect()
    assert auc([(r.score, r.quality) for r in rows]) > 0.97
    assert sum(r.quality == r.predicted for r in rows) / len(rows) > 0.95


def test_language_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001)
    assert found.count() == docs.count()
    rows = found.where("held_out").join(docs.where("lang is not null"), "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_mixed_text_has_both_languages(spark):
    docs = spark.createDataFrame([("a", "abc bca cab " * 200), ("b", "xyz zyx yxz " * 200)], "lang string, text string")
    model = language.fit(docs)
    text = spark.createDataFrame([("abc bca cab " * 60 + "xyz zyx yxz " * 30,), ("abc",), (None,), ("12 ?!",)], "text string")
    got = [r[0] for r in text.select(language.predict(F.col("text"), model)).collect()]
    assert got[0].languages == ["a", "b"] and abs(got[0].shares[0] - 2 / 3) < 0.05
    assert [g.language for g in got[1:]] == ["a", "und", "und"]


def test_word_pairs_matter(spark):
    """Made-up words: an insult counts only beside the mention of a group."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(3000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randint(0, 500)}" for _ in range(20)] + ["grumph"] * insult + ["zorbians"] * group
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(insult and group)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    machine = toxicity.fit(docs, labels.where("doc_id % 2 = 0"), "toxic")
    rows = docs.where("doc_id % 2 = 1").join(labels, "doc_id").select(toxicity.score(F.col("text"), machine).alias("s"), "toxic").collect()
    assert sum((r.s >= 0.5) == r.toxic for r in rows) / len(rows) > 0.97


def test_only_near_copies_are_left_out_of_fitting():
    """Made-up texts: many share a line, few are copies, and copies with another label stay."""
    line = " ".join(f"common{i}" for i in range(40))
    own = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(50)]
    rows = [(i % 2, f"{line} {text}") for i, text in enumerate(own)]
    rows += [(0, f"{line} {own[0]}"), (0, f"{line} {own[2]} end"), (1, f"{line} {own[4]}"), (0, "")]
    texts = pa.array([t for _, t in rows])
    hashes = ([np.array(x, np.int64).view(np.uint64) for x in f(texts).to_pylist()] for f in (toxicity._distinct_terms, toxicity._distinct_shingles))
    kept = toxicity._without_copies(list(zip([y for y, _ in rows], *hashes)))
    assert 51 <= len(kept) <= 52 and sum(y for y, _ in kept) == 26


def test_odd_texts_get_scores(spark, sf001):
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (9, 1)], "doc_id long, label int")
    machine, model = toxicity.fit(odd, labels, "label"), quality.fit(odd, labels, "label")
    rows = odd.select(toxicity.score(F.col("text"), machine).alias("t"), quality.score(F.col("text"), model).alias("q")).collect()
    assert len(rows) == len(ODD) and all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in rows)
    assert rows[0] == rows[1]
    nothing = labels.limit(0)
    assert odd.select(toxicity.score(F.col("text"), toxicity.fit(odd, nothing, "label"))).distinct().count() == 1
    assert odd.select(quality.score(F.col("text"), quality.fit(odd, nothing, "label"))).distinct().count() == 1
    assert queries.document_toxicity(spark, sf001).where("score is null").count() == 0
