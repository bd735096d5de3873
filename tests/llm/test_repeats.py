"""Removal of repeated passages, against a brute-force version."""

import random

from kirana.llm import repeats


def brute(rows, length):
    """Spans to take out of each text, by looking up every window."""
    first = {}
    out = {}
    for doc, text in sorted({(d, (t or "").encode()) for d, t in rows if d is not None}):
        gone = [False] * len(text)
        for p in range(len(text) - length + 1):
            window = text[p : p + length]
            if first.setdefault(window, (doc, p)) != (doc, p):
                gone[p : p + length] = [True] * length
        out[doc] = bytes(b for b, g in zip(text, gone) if not g), gone
    return out


def made_up_rows():
    """Invented texts: copies, shared passages, runs of one letter, periodic text, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, base = text(30), text(120)
    rows = [(i, text(rng.randint(0, 80)) + (shared[rng.randint(0, 9) : rng.randint(100, 140)] if i % 3 == 0 else "") + text(9)) for i in range(40)]
    rows += [(100 + i, base[: 40 * i] + "X" + base[40 * i + rng.randint(0, 3) :]) for i in range(12)]
    rows += [(200, base), (201, base), (202, "z" * 500), (203, "ab " * 150), (204, "ab " * 90 + "q" + "ab " * 90)]
    rows += [(300, None), (301, ""), (302, "x" * 99), (303, "y" * 100), (304, "y" * 100), (None, base), (201, base)]
    rng.shuffle(rows)
    return rows


def test_equals_brute_force(spark):
    rows = made_up_rows()
    for length in (100, 50):
        expected = brute(rows, length)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = repeats.remove_repeats(docs, length=length).collect()
        assert len(got) == len(rows)
        for doc, result in got:
            if doc is None:
                assert not result.spans
                continue
            kept, gone = expected[doc]
            assert bytes(result.kept) == kept, doc
            assert sum(s.end - s.start for s in result.spans) == sum(gone)


def test_segments_do_not_matter(spark, monkeypatch):
    rows = made_up_rows()
    data = [t or "" for _, t in rows]
    import numpy as np
    import pyarrow as pa

    whole = repeats.sampled_blocks(*repeats.flat(pa.array(data)), 100)
    covered = lambda b: {(t, p) for _, _, t, lo, hi, _ in zip(*b) for p in range(lo, hi + 1)}
    monkeypatch.setattr(repeats, "SEGMENT", 300)
    cut = repeats.sampled_blocks(*repeats.flat(pa.array(data)), 100)
    expected = {(i, p) for i, t in enumerate(data) for p in range(len(t.encode()) - 99)}
    assert covered(whole) == covered(cut) == expected
    assert np.isin(whole[0], cut[0]).all()


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_characters_stay_whole(spark):
    docs = spark.createDataFrame([(1, "é" * 60), (2, "aé" + "é" * 60)], "doc_id long, text string")
    kept = {r.doc_id: r.result.kept for r in repeats.remove_repeats(docs, characters=True).collect()}
    assert kept[2] == "a"
    assert "�" not in kept[1]
