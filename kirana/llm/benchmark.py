"""Benchmark items in training text, found through a BM25 index of the items.

The index holds the few test items; every passage of every document is a query
against it.  As in WAND, upper bounds spare most of the work: an item's least
telling terms can't lift it over the threshold on their own, so only postings of
its other terms are read, and an item is scored in full only if these leave it a
chance.  What is retrieved counts as a leak if the passage holds enough of the item's
word n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.text import PUNCTUATION, flat, runs, shingle_hashes, word_hashes

#: Bytes of items per index; larger benchmarks are searched block by block.
BLOCK_BYTES = 32 << 20
_K1, _B = 1.2, 0.75


def _words(text: str | None) -> np.ndarray:
    return word_hashes(flat(pa.array([text], pa.string()))[0], PUNCTUATION)[1]


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), n)[0])


@dataclass
class Index:
    """Postings by term, with BM25 weights as shares of an item's own score."""

    ids: list[int]
    parts: list[list[tuple[int, np.ndarray]]]
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    telling: np.ndarray
    rest: np.ndarray
    span: int
    threshold: float
    overlap: float

    @classmethod
    def build(cls, rows: list[tuple], threshold: float, overlap: float, words: int) -> Index:
        """``rows`` are (id, question, answer); items without a word are left out."""
        known = [(i, [w for w in (_words(q), _words(a)) if len(w)]) for i, q, a in rows]
        known = [(i, p) for i, p in known if p]
        texts = [np.concatenate(p) for _, p in known]
        parts = [[(min(words, len(w)), _grams(w, min(words, len(w)))) for w in p] for _, p in known]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        flat_terms = np.concatenate([np.zeros(0, np.uint64), *texts])
        terms, at = np.unique(flat_terms, return_inverse=True)
        postings, times = np.unique(at * max(1, len(texts)) + owner, return_counts=True)
        term, items = postings // max(1, len(texts)), postings % max(1, len(texts))
        lengths = np.array([len(t) for t in texts], float)
        spread = np.bincount(term, minlength=len(terms))
        rarity = np.log(1 + (len(texts) - spread + 0.5) / (spread + 0.5))
        norm = _K1 * (1 - _B + _B * lengths / max(1.0, lengths.mean() if len(lengths) else 1))
        weights = rarity[term] * times * (_K1 + 1) / (times + norm[items])
        weights /= np.bincount(items, weights, len(texts))[items]
        order = np.lexsort((weights, items))
        sums = np.cumsum(weights[order])
        before = np.append(0, sums)[np.searchsorted(items[order], np.arange(len(texts)))]
        low = np.zeros(len(weights), bool)
        low[order] = sums - before[items[order]] <= threshold / 2
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        return cls([i for i, _ in known], parts, terms, first, items, weights, ~low, np.bincount(items[low], weights[low], len(texts)), int(lengths.max(initial=1)), threshold, overlap)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, list[float]]]:
        """Text number, item number, score, and overlap with question and answer of each leak."""
        data, offsets = flat(texts)
        starts, words = word_hashes(data, PUNCTUATION)
        bounds = np.searchsorted(starts, offsets)
        if not len(words) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at[self.terms[at] != words] = -1
        hits = np.flatnonzero(at >= 0)
        doc = np.searchsorted(bounds, hits, "right") - 1
        stretches = np.append(0, np.cumsum(-(-np.diff(bounds) // self.span)))
        stretch = stretches[doc] + (hits - bounds[doc]) // self.span
        counts = self.first[at[hits] + 1] - self.first[at[hits]]
        which = np.repeat(np.arange(len(hits)), counts)
        posting = self.first[at[hits]][which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        read = self.telling[posting]
        which, posting = which[read], posting[read]
        here = stretch[which]
        earlier = here > stretches[doc[which]]
        pairs = np.unique(np.concatenate([here, here[earlier] - 1]) * len(self.items) + np.concatenate([posting, posting[earlier]]))
        passage, posting = pairs // len(self.items), pairs % len(self.items)
        both, place = np.unique(passage * len(self.ids) + self.items[posting], return_inverse=True)
        hopeful = np.bincount(place, self.weights[posting], len(both)) + self.rest[both % len(self.ids)] >= self.threshold
        best: dict[tuple[int, int], tuple[float, list[float]]] = {}
        for pair in both[hopeful].tolist():
            passage, item = divmod(pair, len(self.ids))
            text = int(np.searchsorted(stretches, passage, "right")) - 1
            lo = bounds[text] + (passage - stretches[text]) * self.span
            hi = min(lo + 2 * self.span, bounds[text + 1])
            found = np.unique(at[lo:hi])
            posts = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in found[found >= 0]])
            score = float(self.weights[posts[self.items[posts] == item]].sum())
            if score < self.threshold:
                continue
            shares = [float(np.isin(grams, _grams(words[lo:hi], n)).mean()) for n, grams in self.parts[item]]
            if min(shares) >= self.overlap:
                best[text, item] = max(best.get((text, item), (0.0, [])), (score, shares))
        for (text, item), (score, shares) in sorted(best.items()):
            yield text, item, score, shares


def find_leaks(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", question: str = "text", answer: str | None = None, threshold: float = 0.6, overlap: float = 0.8, words: int = 5) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    Returns ``key``, ``item``, ``score`` (BM25 as a share of the item's own) and
    ``overlaps``: the share of word n-grams found, of the question and of the answer.
    Passages are as long as two of the longest items and overlap by half, so no item is
    cut.  Null or blank documents hold nothing; items without words are in none;
    of an item without an answer the question alone is compared.
    """
    given = items.select(F.col(item).cast("long").alias("id"), F.col(question).alias("question"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
    size = given.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def search(index: Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo, hi in runs(batch.column(1)):
                    rows = list(index.search(batch.column(1)[lo:hi]))
                    docs = batch.column(0)[lo:hi].take(pa.array([r[0] for r in rows], pa.int64()))
                    yield pa.RecordBatch.from_arrays([docs, pa.array([index.ids[r[1]] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.list_(pa.float64()))], ["doc", "item", "score", "overlaps"])

        docs = documents.select(F.col(key).cast("long"), F.col(text))
        return docs.mapInArrow(run, "doc long, item long, score double, overlaps array<double>")

    found = []
    for block in range(blocks):
        rows = given.where(F.pmod(F.xxhash64("id", "question"), F.lit(blocks)) == block).distinct().orderBy("id", "question").collect()
        found.append(search(Index.build([tuple(r) for r in rows], threshold, overlap, words)))
    return reduce(DataFrame.unionByName, found).select(F.col("doc").alias(key), F.col("item").alias(item), "score", "overlaps")
