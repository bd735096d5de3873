"""Mixing sources to target weights by repeating documents at random.

Each source gets a mean number of repetitions that brings it to its share.  A
document's own number is Poisson distributed around that mean: a hash of its key,
taken as a uniform number, is looked up in the distribution.  Whether a document
is taken thus never depends on other documents, on the order or on the
partitions, and a lost task repeats its decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.storage import written

#: Up to so many sources, the table of their rates is sent to all executors.
BROADCAST_SOURCES = 50_000


def _poisson_steps(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2... events, as far as they matter."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")

    def add(state: Column, k: Column) -> Column:
        log = F.when(k == 0, -mean).otherwise(state["log"] + F.log(mean) - F.log(k.cast("double")))
        total = state["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    start = F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("steps"))
    return F.aggregate(F.sequence(F.lit(0), most), start, add, lambda s: s["steps"])


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, source: str = "source", text: str = "text") -> DataFrame:
    """Per source its size in bytes, target share and mean number of repetitions (``source, size, share, rate``).

    ``weights`` gives relative weights by source; sources that it leaves out get none.
    Without it a source weighs its size to the power ``1 - evenness``: 0 keeps the
    corpus as it is, 1 makes all sources equal.  The mixed corpus is expected to be
    as large as the input.  Each text counts one byte more than it has, so that
    sources of empty texts have a size; a null source is one of its own.
    """
    sizes = documents.groupBy(F.col(source).cast("string").alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(1 - evenness))
    else:
        weight = F.coalesce(*(F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()), F.lit(0.0))
    weighed = written(sizes.withColumn("weight", weight))
    size, total = weighed.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total or 1.0)
    return weighed.select("source", "size", share.alias("share"), (share * F.lit(size or 0) / F.col("size")).alias("rate"))


def mix(documents: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Repeat documents so that sources reach their weights, in random order.

    Returns the columns of ``documents`` and ``copy``, which counts a document's
    repetitions from 0; a column of that name is replaced.  Rows that repeat a key and a
    text are repeated alike.  See :func:`repetition_rates` for the weights.
    """
    rates = repetition_rates(documents, weights, evenness, source, text)
    steps = rates.where("rate > 0").select(F.col("source").alias("_source"), _poisson_steps(F.col("rate")).alias("_steps"))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    if steps.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    taken = documents.join(steps, F.col(source).cast("string").eqNullSafe(F.col("_source")))
    times = F.size(F.filter("_steps", lambda p: p < F.col("_chance")))
    repeated = taken.withColumn("_chance", chance).withColumn("_times", times).where("_times > 0")
    copies = repeated.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).drop("_source", "_steps", "_chance", "_times")
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy"))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
