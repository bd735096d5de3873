"""Languages of a text as a mixture, by expectation-maximisation.

Each language has a likelihood for every three consecutive bytes.  A text is
taken as a mixture of languages: expectation-maximisation finds the proportions,
and a penalised likelihood decides how many languages it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.text import SEGMENT, flat, runs

#: Three-byte sequences are hashed into so many bins.
BINS = 1 << 15
#: So many neighbouring sequences are taken to be in one language.
UNIT = 48
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Digits and punctuation tell nothing about the language.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _bins(data: np.ndarray) -> np.ndarray:
    """The bin of the three bytes that start at each byte; past the end come spaces."""
    x = np.append(_LOWER[data], np.array([32, 32], np.uint32))
    h = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B) + x[2:] * np.uint32(0xC2B2AE35)
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


@dataclass
class LanguageModel:
    """Log-likelihood of every bin in each language."""

    languages: list[str]
    likelihood: np.ndarray
    penalty: float = 4.0

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods of every unit (rows) in each language, and each text's first unit."""
        data, offsets = flat(texts)
        counts = -(-np.diff(offsets) // UNIT)
        first = np.concatenate([[0], np.cumsum(counts)])
        starts = np.repeat(offsets[:-1] - first[:-1] * UNIT, counts) + np.arange(first[-1]) * UNIT
        bins = _bins(data)
        return np.stack([np.add.reduceat(row[bins], starts) for row in self.likelihood], axis=1), first

    def mixtures(self, units: np.ndarray, first: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Proportions of each text's languages, 0 for those that the penalty leaves out."""
        starts, counts = first[:-1], np.diff(first)
        top = units.max(axis=1, keepdims=True)
        like = np.exp(np.maximum(units - top, -60))

        def maximise(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(rounds):
                joint = like * np.repeat(share, counts, axis=0) + 1e-30
                share = np.add.reduceat(joint / joint.sum(1, keepdims=True), starts) / counts[:, None] * (share > 0)
                share /= share.sum(1, keepdims=True)
            total = (like * np.repeat(share, counts, axis=0)).sum(1)
            return share, np.add.reduceat(np.log(total + 1e-30), starts)

        n = len(self.languages)
        full, _ = maximise(np.full((len(starts), n), 1 / n))
        rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        best, best_value = np.zeros_like(full), np.full(len(starts), -np.inf)
        for size in range(1, n + 1):
            allowed = (full + 1e-6) * (rank < size)
            share, value = maximise(allowed / allowed.sum(1, keepdims=True))
            value -= self.penalty * size * np.log(counts + 1)
            better = value > best_value
            best[better], best_value[better] = share[better], value[better]
            if size > 1 and not better.any():
                break
        return best

    def predict(self, texts: pa.Array) -> pa.Array:
        out = []
        for lo, hi in runs(texts, SEGMENT):
            part = texts[lo:hi]
            has_letter = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            share = self.mixtures(*self.units(part)) if self.languages else np.zeros((hi - lo, 0))
            for known, row in zip(has_letter, share):
                order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0] if known else []
                out.append({
                    "language": self.languages[order[0]] if order else UNKNOWN,
                    "score": min(1.0, float(row[order[0]])) if order else 0.0,
                    "languages": [self.languages[i] for i in order],
                    "shares": [float(row[i]) for i in order],
                })
        return pa.array(out, pa.struct([("language", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))]))


def fit(documents: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from every text with a language; all of them are counted.

    Only the counts per language and bin reach the driver.  Rows without text
    or language are passed over.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            for lo, hi in runs(batch.column(1), SEGMENT):
                data, offsets = flat(batch.column(1)[lo:hi])
                code = np.repeat(names.indices[lo:hi].to_numpy(), np.diff(offsets))
                found = np.bincount(code * BINS + _bins(data), minlength=len(names.dictionary) * BINS).reshape(-1, BINS)
                for i in np.unique(code):
                    name = names.dictionary[int(i)].as_py()
                    totals[name] = totals.get(name, 0) + found[i]
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(seen), pa.string()), "bin": pa.array(seen, pa.int32()), "n": pa.array(counts[seen], pa.int64())})

    rows = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(language).cast("string"), F.col(text))
    table = rows.mapInArrow(count, "language string, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table["language"].to_pylist()))
    counts = np.zeros((len(names), BINS))
    at = np.searchsorted(names, table["language"].to_numpy()) if names else []
    counts[at, table["bin"].to_numpy()] = table["n"].to_numpy()
    smooth = counts + 0.5
    return LanguageModel(names, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32))


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of the main language, its share (0 to 1), and all languages with their shares.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    return F.arrow_udf(model.predict, "language string, score double, languages array<string>, shares array<double>")(text)
