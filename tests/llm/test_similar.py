"""Similar documents, against a comparison of all pairs."""

import random
import re

import pytest

from kirana.llm import similar


def brute(rows, rule):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + rule.words]) for i in range(len(words) - rule.words + 1)} or ({tuple(words)} if words else set())
        sets[doc] = grams
    label = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d]) for d in sets}, len(links)


def made_up_rows():
    """Invented texts: edited copies of many lengths, short and odd ones."""
    rng = random.Random(3)
    rows = []
    for size in [1, 2, 3, 5, 8, 12, 15, 20, 28, 35, 41, 60, 100, 250, 700]:
        base = [f"w{rng.randint(0, 400)}" for _ in range(size)]
        for copy in range(14):
            words = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                kind, at = rng.random(), rng.randrange(len(words))
                words[at : at + (kind > 0.3)] = [f"v{rng.randint(0, 99)}"] if kind < 0.8 else []
                words = words or ["x"]
            rows.append(" ".join(words))
    rows += ["", None, " \n ", "A b C", "a B c", "Ab ab ab ab ab ab", "ab ab ab ab", "one two", "One  two"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("rule", [similar.Rule(3, 90), similar.Rule(5, 80), similar.Rule(1, 60)])
def test_equals_all_pairs(spark, rule, monkeypatch):
    rows = made_up_rows()
    expected, links = brute(rows, rule)
    assert links > 100
    monkeypatch.setattr(similar, "BLOCK_SETS", 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, rule).collect()}
    assert got == expected


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    got = sorted(similar.similar_documents(docs, similar.Rule(3, 90)).collect(), key=str)
    assert [r.component_id for r in got if r.doc_id] == [1, 1, 1]
    assert len(got) == 4
    assert similar.similar_documents(docs.limit(0), similar.Rule()).count() == 0


def test_texts_with_fewer_words_than_a_shingle(spark):
    """Each alone in its batch, one of them very long.  All texts are made up."""
    texts = ["one two", "x" * 3_000_000, "ONE  two", None, "three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5, "doc_id")
    found = similar.similar_documents(docs, similar.Rule()).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(0, 1, 0), (1, 1, 1), (2, 1, 0), (3, 0, 3), (4, 1, 4)]
