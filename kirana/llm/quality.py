"""Quality scores from attention over a document's passages.

Only whole documents are labelled, yet often a single passage is junk.  Every
passage is encoded; a gated attention, learned from the document labels, weighs
the passages; the weighted sum is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.sampling import labelled_sample
from kirana.llm.text import flat, runs, word_hashes

#: Bytes of text in a passage.
PASSAGE = 1024
_KINDS = [range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\r", b".", b",", b"|", b"!", b"?", b"#$%&*", b"\"'()[]{}<>", b"-_/:;=+~^`@\\", range(128, 256)]
_KIND = np.zeros(256, np.int64)
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
_N = len(_KINDS)
_LAGS = (1, 2, 3, 4)
FEATURES = _N * _N + len(_LAGS) + 1


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages and the index of each text's first; every text has one at least.

    They are the shares of neighbouring kinds of characters, how many words
    repeat one of the few before them, and the length of words.
    """
    data, offsets = flat(texts)
    counts = -(-np.diff(offsets) // PASSAGE)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    passage = np.repeat(first[:-1], np.diff(offsets)) + at // PASSAGE
    kind = _KIND[data]
    pairs = kind * _N + np.append(kind[1:], 4)
    n = int(first[-1])
    out = np.zeros((n, FEATURES), np.float32)
    lengths = np.bincount(passage, minlength=n)
    out[:, : _N * _N] = np.sqrt(np.bincount(passage * _N * _N + pairs, minlength=n * _N * _N).reshape(n, -1) / lengths[:, None])
    starts, words = word_hashes(data)
    where = passage[starts]
    total = np.maximum(np.bincount(where, minlength=n), 1)
    for i, lag in enumerate(_LAGS):
        same = words[lag:] == words[:-lag]
        out[:, _N * _N + i] = np.bincount(where[lag:][same], minlength=n) / total
    out[:, -1] = np.minimum(lengths / total, 50) / 50
    return out, first


@dataclass
class AttentionModel:
    """Encoder, the two gates of the attention, and the classifier."""

    encode: np.ndarray
    look: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray):
        starts, counts = first[:-1], np.diff(first)
        h = np.tanh(x @ self.encode[:-1] + self.encode[-1])
        t, g = np.tanh(h @ self.look), 1 / (1 + np.exp(-(h @ self.gate)))
        raw = (t * g) @ self.attend
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        a = e / np.repeat(np.add.reduceat(e, starts), counts)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ self.classify[:-1] + self.classify[-1], -30, 30)))
        return h, t, g, a, z, p

    def slopes(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, in the order of the fields."""
        h, t, g, a, z, p = self.forward(x, first)
        counts = np.diff(first)
        error = (p - y) / len(y)
        dz = np.repeat(error[:, None] * self.classify[:-1], counts, axis=0)
        da = (dz * h).sum(1)
        draw = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), counts))
        dt = draw[:, None] * self.attend * g * (1 - t**2)
        dg = draw[:, None] * self.attend * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ self.look.T + dg @ self.gate.T) * (1 - h**2)
        return [np.vstack([x.T @ dh, dh.sum(0)]), h.T @ dt, h.T @ dg, (t * g).T @ draw, np.append(z.T @ error, error.sum())]

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for lo, hi in runs(texts, 1 << 20):
            out[lo:hi] = self.forward(*passages(texts[lo:hi]))[-1]
        return out


def fit(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", max_documents: int = 6_000, width: int = 24, gates: int = 8, steps: int = 250) -> AttentionModel:
    """Fit on at most about ``max_documents`` labelled texts, chosen by a hash of their key.

    Labels other than 0 and 1 are passed over; null texts count as empty.
    With no labelled text every score is one half.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        rows = [passages(texts[i : i + 1])[0].ravel() for i in range(len(texts))]
        return pa.array(rows, pa.list_(pa.float32()))

    chosen = labelled_sample(documents, labels, label, key, text, max_documents)
    sample = chosen.select("label", F.arrow_udf(encoded, "array<float>")("text").alias("x")).toArrow()
    rng = np.random.default_rng(0)
    model = AttentionModel(
        np.vstack([rng.normal(0, 0.3, (FEATURES, width)), np.zeros((1, width))]).astype(np.float32),
        *(rng.normal(0, 0.3, shape).astype(np.float32) for shape in ((width, gates), (width, gates), (gates,))),
        np.zeros(width + 1, np.float32),
    )
    if not sample.num_rows:
        return model
    texts = sorted(((v.values.to_numpy(), y) for v, y in zip(sample["x"], sample["label"].to_pylist())), key=lambda t: (len(t[0]), t[0].tobytes(), t[1]))
    x = np.concatenate([v for v, _ in texts]).reshape(-1, FEATURES)
    first = np.concatenate([[0], np.cumsum([len(v) // FEATURES for v, _ in texts])])
    y = np.array([v for _, v in texts], np.float32)
    fields = list(vars(model))
    state = {f: np.zeros((2, *getattr(model, f).shape), np.float32) for f in fields}
    for step in range(1, steps + 1):
        for f, slope in zip(fields, model.slopes(x, first, y)):
            s = state[f]
            s[0] += 0.1 * (slope - s[0])
            s[1] += 0.01 * (slope**2 - s[1])
            move = 0.02 * (s[0] / (1 - 0.9**step)) / (np.sqrt(s[1] / (1 - 0.99**step)) + 1e-7)
            setattr(model, f, (getattr(model, f) - move).astype(np.float32))
    return model


def score(text: Column, model: AttentionModel) -> Column:
    """Quality of a text column, 0 to 1, higher for better texts.  A null text scores as an empty one."""

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return F.arrow_udf(scored, "double")(text)
