"""Nearest neighbours by inner product, through binary codes with several indexes.

Learned rotations turn a vector into a code of signs; near vectors differ in few of
them.  A code is cut into bytes, each with its own index.  Codes within a Hamming
radius agree in one byte up to a share of that radius, so probing the buckets near
the query's bytes retrieves every one of them; these are ranked by the vectors
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 32_768, 4_096
BITS = 256
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Coder:
    """Rotations, the longest norm, and the radius that holds nearly all near neighbours."""

    rotations: np.ndarray
    longest: float
    radius: int = BITS

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes.

        One more coordinate fills every stored vector up to the longest norm, which
        turns the largest inner product into the smallest angle.
        """
        fill = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.packbits(np.column_stack([vectors, fill]) @ self.rotations > 0, axis=1)


def learn(sample: np.ndarray, longest: float, k: int, recall: float, rounds: int = 15) -> Coder:
    """Fit rotations to a sample by turns of quantising and rotating, and measure the radius on it."""
    d, rng, parts = sample.shape[1] + 1, np.random.default_rng(0), []
    fill = np.sqrt(np.maximum(longest**2 - (sample**2).sum(1), 0))
    x = np.column_stack([sample, fill])
    while sum(p.shape[1] for p in parts) < BITS:
        rotation = np.linalg.qr(rng.normal(size=(d, d)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ rotation))
            rotation = u @ v
        parts.append(rotation)
    coder = Coder(np.concatenate(parts, axis=1)[:, :BITS], longest)
    codes, asked = coder.codes(sample), sample[:: max(1, len(sample) // 200)]
    distances = []
    for vector, code in zip(asked, coder.codes(asked, query=True)):
        near = np.argsort(-(sample @ vector), kind="stable")[: k + 1]
        distances.append(np.bitwise_count(codes[near] ^ code).sum(1, dtype=np.int64))
    if distances:
        coder.radius = int(np.quantile(np.concatenate(distances), recall)) + 1
    return coder


class CodeIndex:
    """Codes of a block, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.wide = codes.view(np.uint64)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sizes = np.stack([np.bincount(c, minlength=256) for c in codes.T])
        self.ends = np.cumsum(self.sizes, axis=1)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in ``radius`` bits at most."""
        probed = _APART[code] <= radius // self.codes.shape[1]
        if (self.sizes * probed).sum() < len(self.codes) // 2:
            buckets = [self.order[self.ends[i, b] - self.sizes[i, b] : self.ends[i, b], i] for i, b in np.argwhere(probed & (self.sizes > 0))]
            rows = np.unique(np.concatenate([np.zeros(0, np.int64), *buckets]))
        else:
            rows = np.arange(len(self.codes))
        apart = np.bitwise_count(self.wide[rows] ^ code.view(np.uint64)).sum(1, dtype=np.int64)
        return rows[apart <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def _search(coder: Coder, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and stored.num_rows:
            ids, vectors = stored["id"].to_numpy(), _matrix(stored["vector"])
            index, questions = CodeIndex(coder.codes(vectors)), _matrix(asked["vector"])
            for query, vector, code in zip(asked["id"].to_numpy(), questions, coder.codes(questions, query=True)):
                radius = coder.radius
                while len(rows := index.within(code, radius)) <= k and radius < BITS:
                    radius = min(BITS, radius + BITS // 16)
                rows = rows[ids[rows] != query]
                scores = (vectors[rows] * vector).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append((np.full(len(best), query), ids[rows][best], scores[best]))
        query, found, scores = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": query, "vec_id": found, "score": scores})

    return run


def nearest(vectors: DataFrame, asked: str, k: int = 20, key: str = "vec_id", vector: str = "embedding", sample: int = 20_000, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where the SQL condition ``asked`` holds.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller key, and no row
    finds itself.  Codes are learned on about ``sample`` vectors; every vector is
    indexed.  Within a block the radius widens until it holds more than ``k`` codes.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite numbers take no part, nor do rows without a key.
    """
    number = F.col("vector")
    good = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(asked).alias("asked")).where(F.col("id").isNotNull() & good)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common.length)
    share = min(1.0, sample / common.n)
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("id").select("vector").toArrow()
    coder = learn(_matrix(chosen["vector"]) if chosen.num_rows else np.ones((1, common.length)), common.square**0.5, k, recall)
    blocks, parts = -(-common.n // BLOCK_VECTORS), -(-max(1, common.asked) // BLOCK_QUERIES)

    def dealt(frame: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(number)).cast("int").alias(own)
        return frame.select("id", "vector", place, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    questions = dealt(rows.where("asked"), "part", parts, "block", blocks).groupBy("block", "part")
    stored = dealt(rows, "block", blocks, "part", parts).groupBy("block", "part")
    found = questions.cogroup(stored).applyInArrow(_search(coder, k), result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
