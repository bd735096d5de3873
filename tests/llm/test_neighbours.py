"""Nearest neighbours against a full comparison."""

import numpy as np

from kirana.llm import neighbours


def exact(vectors, k):
    ids = np.array([i for i, _ in vectors])
    x = np.array([v for _, v in vectors])
    out = {}
    for i, v in vectors:
        if i % 20 == 0:
            scores = (x * v).sum(1)
            out[i] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


def test_recall_order_and_odd_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    x[100:160] = x[100]
    good = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [1.0] * 15 + [float("nan")]), (5060, [1.0] * 15 + [None]), (5080, [1.0]), (5100, [float("inf")] * 16), (None, [1.0] * 16)]
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 1000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    expected = exact(good, 20)
    assert found.keys() == expected.keys()
    assert all(len(v) == 20 for v in found.values())
    assert np.mean([len({a for a, _ in found[q]} & {a for a, _ in expected[q]}) / 20 for q in expected]) >= 0.9
    assert all(np.isclose(s, np.dot(x[q], x[v]), rtol=1e-12) for q, rows in found.items() for v, s in rows)
    assert [v for v, _ in found[100]][:5] == [v for v, _ in expected[100]][:5]


def test_index_probing_equals_scan():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 256, (4000, 32), dtype=np.uint8)
    codes[1:50] = codes[0]
    codes[1:50, 3] ^= 5
    index = neighbours.CodeIndex(codes)
    for radius in (0, 2, 40, 110, 256):
        apart = np.bitwise_count(codes ^ codes[0]).sum(1, dtype=int)
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in neighbours.nearest(df, "vec_id % 20 = 0").orderBy("rank").collect()] == [(1, 0.5), (2, 0.5)]
    assert neighbours.nearest(df.limit(0), "vec_id % 20 = 0").count() == 0
