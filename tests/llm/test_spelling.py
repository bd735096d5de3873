"""Spelling variants of made-up words, against comparing every pair."""

import random

import pytest
from pyspark.sql import functions as F

from kirana.llm import spelling


def apart(a, b):
    """Whether one edit turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def test_pairs_for_any_words():
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(400)})
    sought = rng.sample(words, 150) + ["b" * 300]
    found = {(sought[a], words[b]) for a, b in zip(*spelling.one_edit_apart(sought, words))}
    assert found == {(a, b) for a in sought for b in words if apart(a, b)}


def texts(spark, rows):
    return spark.createDataFrame([(t,) for t in rows], "text string").withColumn("word", F.lit("extra")).withColumn("n", F.lit("x"))


@pytest.mark.parametrize("block", [50_000, 7])
def test_forms_and_roots(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(4)
    count = {"received": 400, "recieved": 2, "receivedd": 40, "receiveddd": 4, "eceived": 3, "étranger": 30, "etranger": 2, "strange": 5}
    count |= {"rec" + "".join(rng.choice("eiv") for _ in range(5)): rng.randint(2, 60) for _ in range(60)}
    words = [w for w, n in count.items() for _ in range(n)]
    rng.shuffle(words)
    found = spelling.variants(spelling.vocabulary(texts(spark, [" ".join(words), None, "", "once-only 12", "sho rt sho rt"])))
    want = {}
    for w, n in count.items():
        near = sorted((o for o in count if apart(w, o)), key=lambda o: (-count[o], o))
        want[w] = (near[0] if near and count[near[0]] >= 10 * n else None, n, len(near))
    got = {r.word: r for r in found.collect()}
    assert {w: (r.form, r.n, r.n_near) for w, r in got.items()} == want
    for w, r in got.items():
        end = w
        while want[end][0]:
            end = want[end][0]
        assert r.root == end and r.form_n == (count[r.form] if r.form else None)
    assert got["receiveddd"].root == "received"


def test_words(spark):
    found = spelling.vocabulary(texts(spark, ["ABCDEFG abcdefg Àbcdefgàbcdefg", "abcdefgĀbcdefgh", "ÀBCDEFGàbcdefg", "z" * 5_000_000 + " " + "Z" * 5_000_000]))
    assert {(r.word, r.n) for r in found.collect()} == {("abcdefg", 3), ("Àbcdefgàbcdefg", 2), ("z" * 5_000_000, 2)}


def test_empty_table(spark):
    assert spelling.variants(spelling.vocabulary(texts(spark, ["x"]))).count() == 0
