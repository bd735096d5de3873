"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, key: str, text: str, size: int) -> DataFrame:
    """Columns ``label`` (0 or 1) and ``text`` of about ``size`` labelled documents at most.

    The keys are chosen by hash from ``labels`` alone, so that what is joined
    to the documents is bounded and can be broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    count = known.count()
    if count > size:
        known = known.where(F.pmod(F.xxhash64(F.lit(7), "key"), F.lit(_STEPS)) < int(_STEPS * size / count))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(known), "key").select("label", "text")
