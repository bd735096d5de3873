"""Token counts of texts, kept in a cache so that every distinct text is encoded once.

The cache is a table of ``tokenizer`` (digest of the vocabulary file), ``content`` (digest of
the normalised text) and ``n_tokens``.  A run joins its digests to it, encodes what is
missing and appends the new counts.  A new version of a vocabulary has a new digest, so old
counts are never mistaken for its own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.jobs.members import finished_parts, new_part
from kirana.llm.text import SPACES, flat, runs, word_hashes
from kirana.operators.lookup import can_broadcast

#: Bytes of text that are encoded at a time; their tokens take about a hundred times as much.
PIECE = 1 << 18
#: Bytes of text among whose words repeated ones are looked for.
TOGETHER = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's file: ``.json`` for the tokenizers library, ``.model`` for sentencepiece.

    ``by_word`` says that the tokenizer takes white space as a mere break between words, so that
    the tokens of a text are those of its words.  Then a word that occurs again is not encoded
    again, and texts that differ only in white space around them share a count.
    """

    data: bytes
    kind: str
    by_word: bool = False

    @classmethod
    def read(cls, path: str, by_word: bool = False) -> Vocabulary:
        """Read the file on the driver; tasks get its contents, not its path."""
        with open(path, "rb") as file:
            return cls(file.read(), os.path.splitext(path)[1], by_word)

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(self.data + bytes([self.by_word])).hexdigest()

    def normalised(self, text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        return F.btrim(text, F.lit(SPACES.decode())) if self.by_word else text


@cache
def _encoder(data: bytes, kind: str):
    """A function from texts to their numbers of tokens, without begin, end or padding."""
    if kind == ".json":
        # Spark runs one task on each core; threads of the library would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(data)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    raise ValueError(f"no tokenizer is known for {kind!r} files")


def _by_word(texts: pa.Array, count) -> np.ndarray:
    """Tokens of each text, from those of its distinct words."""
    data, offsets = flat(texts)
    starts, hashes = word_hashes(data, SPACES, lower=False)
    space = np.isin(data, np.frombuffer(SPACES, np.uint8))
    ends = np.flatnonzero(space & ~np.append(True, space[:-1]))
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    tokens = np.array(count([raw[a:b].decode() for a, b in zip(starts[first], ends[first])]), np.int64)
    return np.bincount(np.searchsorted(offsets, starts, "right") - 1, tokens[word] if len(word) else None, len(texts)).astype(np.int64)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    count = _encoder(vocabulary.data, vocabulary.kind)
    for batch in batches:
        content, texts = batch.columns
        for lo, hi in runs(texts, TOGETHER if vocabulary.by_word else PIECE):
            numbers = _by_word(texts[lo:hi], count) if vocabulary.by_word else count(texts[lo:hi].to_pylist())
            yield pa.RecordBatch.from_arrays([content[lo:hi], pa.array(numbers, pa.int64())], ["content", "n_tokens"])


def _missing(texts: DataFrame, known: DataFrame | None) -> DataFrame:
    """One row, ``content`` and ``text``, for each distinct content without a stored count.

    Where the missing digests are few, texts are dropped before the shuffle; equal texts are
    always reduced to one within each task first, however many there are.
    """
    missing = None
    if known is not None:
        missing = texts.select("content").distinct().join(known, "content", "left_anti")
        if can_broadcast(texts.sparkSession, missing.count(), missing.schema):
            texts, missing = texts.join(F.broadcast(missing), "content"), None
    distinct = texts.groupBy("content").agg(F.any_value("text").alias("text"))
    return distinct if missing is None else distinct.join(missing, "content", "left_semi")


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, stored: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``stored`` is the folder of the cache, on storage that all executors share; it is made
    by the first run.  Its parts count once they are complete, so a stopped run leaves
    nothing half done.  Null is the empty text.  Repeated rows stay, also without a key; other columns
    are dropped.
    """
    spark = documents.sparkSession
    normal = vocabulary.normalised(F.col(text))
    texts = documents.select(F.sha2(normal, 256).alias("content"), normal.alias("text"))
    mine = F.col("tokenizer") == vocabulary.digest

    def known() -> DataFrame | None:
        parts = finished_parts(spark, stored)
        return None if parts is None else parts.where(mine).select("content", "n_tokens")

    new = _missing(texts, known()).mapInArrow(partial(_encode, vocabulary=vocabulary), "content string, n_tokens long")
    new.select(F.lit(vocabulary.digest).alias("tokenizer"), "content", "n_tokens").write.parquet(f"{stored}/{new_part()}")
    # Two runs at a time may both have added a text; they agree on its count.
    counts = known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    described = documents.select(F.col(key).alias("_key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.sha2(normal, 256).alias("content"))
    return described.join(counts, "content").select(F.col("_key").alias(key), "n_bytes", "n_tokens")
