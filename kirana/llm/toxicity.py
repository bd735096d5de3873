"""Toxicity scores from a factorization machine over hashed terms.

The machine adds a weight per term and, for each pair of terms in a text, the
product of their learned vectors: an insult beside the mention of a group can
count for more than the two words alone.  It is fitted on a bounded sample of
labelled texts; scoring runs inside the tasks over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.sampling import labelled_sample
from kirana.llm.text import PUNCTUATION, flat, runs, shingle_hashes, word_hashes


@dataclass
class FactorizationMachine:
    """Known terms (sorted hashes) with a weight and a vector each."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def margins(self, present: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of ``n`` texts; text ``rows[i]`` has the term ``present[i]``, each pair once."""
        linear = np.bincount(rows, self.weights[present], n)
        pairs = np.zeros(n)
        for v in self.vectors.T:
            pairs += np.bincount(rows, v[present], n) ** 2 - np.bincount(rows, v[present] ** 2, n)
        return self.bias + linear + pairs / 2

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for lo, hi in runs(texts):
            data, offsets = flat(texts[lo:hi])
            starts, words = word_hashes(data, PUNCTUATION)
            rows = np.searchsorted(offsets, starts, "right") - 1
            if len(self.terms):
                at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
                known = self.terms[at] == words
                found = np.unique(rows[known] * len(self.terms) + at[known])
                rows, present = found // len(self.terms), found % len(self.terms)
            else:
                rows = present = np.zeros(0, np.int64)
            out[lo:hi] = 1 / (1 + np.exp(-np.clip(self.margins(present, rows, hi - lo), -30, 30)))
        return out


def _distinct_terms(texts: pa.Array) -> pa.Array:
    """The distinct term hashes of each text."""
    return _distinct(texts, 1)


def _distinct_shingles(texts: pa.Array) -> pa.Array:
    """The distinct hashes of each text's runs of three words, in order."""
    return _distinct(texts, 3)


def _distinct(texts: pa.Array, length: int) -> pa.Array:
    out = []
    for i in range(len(texts)):
        data, _ = flat(texts[i : i + 1])
        _, words = word_hashes(data, PUNCTUATION)
        if length > 1:
            words, _ = shingle_hashes(words, np.array([0, len(words)]), length)
        out.append(np.unique(words).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _without_copies(texts: list[tuple[int, np.ndarray, np.ndarray]], least: float = 0.8) -> list[tuple[int, np.ndarray]]:
    """Label and terms of all texts but near copies of one with the same label.

    Near copies share ``least`` of all their shingles.  Only texts with the same
    smallest shingle are compared, as most near copies have.
    """
    alike: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
    for label, terms, shingles in sorted(texts, key=lambda t: (t[0], len(t[1]), t[1].tobytes(), t[2].tobytes())):
        if not len(terms):
            continue
        kept = alike.setdefault((label, int(shingles[0])), [])
        if kept:
            sizes = np.array([len(x) for _, x in kept])
            held = np.isin(np.concatenate([x for _, x in kept]), shingles)
            common = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
            if (common >= least * (sizes + len(shingles) - common)).any():
                continue
        kept.append((terms, shingles))
    return [(label, terms) for (label, _), kept in sorted(alike.items(), key=lambda k: k[0]) for terms, _ in kept]


def _informative(rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, least: float = 10.8):
    """The terms whose presence depends on the label, by the likelihood-ratio test."""
    known, at = np.unique(terms, return_inverse=True)
    n1, n = toxic.sum(), len(toxic)
    a = np.bincount(at, toxic[rows], len(known))
    both = np.bincount(at, minlength=len(known)).astype(float)

    def cell(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    b = both - a
    g = 2 * (cell(a, both * n1 / n) + cell(b, both * (n - n1) / n) + cell(n1 - a, (n - both) * n1 / n) + cell(n - n1 - b, (n - both) * (n - n1) / n))
    best = np.flatnonzero((g >= least) & (both > 1))
    odds = np.log((a[best] + 0.5) / (n1 + 1)) - np.log((b[best] + 0.5) / (n - n1 + 1))
    return known[best], odds


def fit(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_documents: int = 10_000, factors: int = 4, epochs: int = 300) -> FactorizationMachine:
    """Fit on at most about ``max_documents`` labelled texts, chosen by a hash of their key.

    Labels other than 0 and 1 are passed over; null texts count as empty.  Of near copies with the same label one is used.  Without both labels the
    machine knows no terms and gives every text the same score.
    """
    terms_of, shingles_of = (F.arrow_udf(f, "array<long>") for f in (_distinct_terms, _distinct_shingles))
    rows = labelled_sample(documents, labels, label, key, text, max_documents)
    sample = rows.select("label", terms_of("text").alias("terms"), shingles_of("text").alias("shingles")).toArrow()
    hashes = ([x.values.to_numpy().view(np.uint64) for x in sample[c]] for c in ("terms", "shingles"))
    texts = _without_copies(list(zip(sample["label"].to_pylist(), *hashes)))
    toxic = np.array([y for y, _ in texts], float)
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    nothing = FactorizationMachine(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, factors)), bias)
    if not 0 < toxic.sum() < len(toxic):
        return nothing
    rows_at = np.repeat(np.arange(len(texts)), [len(x) for _, x in texts])
    terms = np.concatenate([x for _, x in texts])
    known, odds = _informative(rows_at, terms, toxic)
    if not len(known):
        return nothing
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    keep = known[at] == terms
    machine = FactorizationMachine(known, odds / 2, np.random.default_rng(0).normal(0, 0.01, (len(known), factors)), bias)
    _descend(machine, at[keep], rows_at[keep], toxic, epochs)
    return machine


def _descend(m: FactorizationMachine, present: np.ndarray, rows: np.ndarray, y: np.ndarray, epochs: int, rate: float = 0.05, decay: float = 1e-4) -> None:
    """Minimise the logistic loss with Adam over the whole sample."""
    n, k = len(y), len(m.terms)
    state = [np.zeros((2, *x.shape)) for x in (m.weights, m.vectors, np.zeros(1))]
    for step in range(1, epochs + 1):
        error = (1 / (1 + np.exp(-np.clip(m.margins(present, rows, n), -30, 30))) - y) / n
        slopes = [np.bincount(present, error[rows], k) + decay * m.weights, np.empty_like(m.vectors), np.array([error.sum()])]
        for f, v in enumerate(m.vectors.T):
            sums = np.bincount(rows, v[present], n)
            slopes[1][:, f] = np.bincount(present, error[rows] * (sums[rows] - v[present]), k) + decay * v
        moves = []
        for s, slope in zip(state, slopes):
            s[0] += 0.1 * (slope - s[0])
            s[1] += 0.001 * (slope**2 - s[1])
            moves.append(rate * (s[0] / (1 - 0.9**step)) / (np.sqrt(s[1] / (1 - 0.999**step)) + 1e-8))
        m.weights = m.weights - moves[0]
        m.vectors = m.vectors - moves[1]
        m.bias -= float(moves[2][0])


def score(text: Column, machine: FactorizationMachine) -> Column:
    """Toxicity of a text column, 0 to 1.  Null and empty texts get the score of a text without known terms."""

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores(texts))

    return F.arrow_udf(scored, "double")(text)
