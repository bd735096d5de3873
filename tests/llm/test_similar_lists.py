"""Lists of documents by key: pairs from short ones, stars from long ones, wherever batches end."""

import random

import pyarrow as pa

from kirana.llm import similar


def test_lists_for_any_batches():
    rng = random.Random(6)
    rows = []
    for key in range(200):
        size = rng.choice([1, 2, 3, 8, 9, 10, 30, 32, 33, 34, 90])
        sizes = [10] * size
        if key % 7 == 0:
            sizes[0] = -10
        rows += [(key, 1000 * key + i, n) for i, n in enumerate(sizes)]
    lists = {}
    for key, doc, n in rows:
        lists.setdefault(key, []).append((doc, n))
    for step in (1, 5, 64, len(rows)):
        batches = [pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows[at : at + step]], pa.int64()) for i, n in enumerate(("key", "doc", "size"))}) for at in range(0, len(rows), step)]
        found = {True: set(), False: set()}
        for batch in similar._lists(iter(batches), 80):
            for a, b, sure in zip(*(c.to_pylist() for c in batch.columns)):
                if a != b:
                    found[sure].add((a, b))
        for members in lists.values():
            docs = [d for d, _ in members]
            star = {(docs[0], d) for d in docs[1:]}
            if len(docs) > similar.SHORT or members[0][1] < 0:
                assert star <= found[True], (step, len(docs))
            else:
                assert {(a, b) for a in docs for b in docs if a < b} <= found[False]
                assert not star & found[True]
