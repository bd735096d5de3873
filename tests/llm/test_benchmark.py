"""Benchmark items in documents, against a direct comparison of word n-grams."""

import random

from kirana.llm import benchmark


def made_up_tables():
    """Invented items and documents, some of which hold an item whole, edited or in part."""
    rng = random.Random(8)
    common = ["the", "of", "and", "in", "to"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else f"w{rng.randint(0, 3000)}"
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.randint(12, 60)), text(6) if i % 2 else None) for i in range(30)] + [(90, None, None), (91, "", ""), (92, "a b", None)]
    docs, leaks = [], set()
    for d in range(200):
        item = items[d % 30]
        whole = f"{item[1]} {item[2] or ''}"
        if d % 4 == 0:
            body = whole.upper().replace(" ", ", ", 3)
            leaks.add((d, item[0]))
        elif d % 4 == 1:
            words = whole.split()
            body = " ".join(words[: len(words) // 2])
        else:
            body = ""
        docs.append((d, f"{text(rng.randint(0, 400))}\n{body}\n{text(rng.randint(0, 300))}"))
    return docs + [(900, None), (901, ""), (None, "x")], items, leaks


def test_finds_whole_items_only(spark):
    docs, items, leaks = made_up_tables()
    got = benchmark.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, q string, a string"), question="q", answer="a")
    rows = got.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == leaks
    assert all(min(r.overlaps) >= 0.8 and r.score >= 0.6 for r in rows)


def test_blocks_find_the_same(spark, monkeypatch):
    docs, items, leaks = made_up_tables()
    monkeypatch.setattr(benchmark, "BLOCK_BYTES", 2_000)
    got = benchmark.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, q string, a string"), question="q", answer="a")
    assert {(r.doc_id, r.item_id) for r in got.collect()} == leaks


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark.find_leaks(docs, items).count() == 0
    assert benchmark.find_leaks(docs.limit(0), docs.selectExpr("doc_id item_id", "text")).count() == 0
