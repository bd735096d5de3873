"""The operators of this subpackage applied to the tables of a folder.

Every function takes the session and a folder with ``<table>.parquet`` inputs.
Models never see the rows that they are judged on: those whose key falls in a
fixed remainder class are held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.jobs.warehouse import run_folder
from kirana.llm import benchmark, language, licences, mixing, neighbours, quality, repeats, similar, token_counts, toxicity, url_rules

#: A document is flagged, or counts as good, from this score on.
CUT = 0.3
#: Tokens that a training example holds.
CONTEXT = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(key: str, parts: int, part: int) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)) == part


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The toxicity model, fitted on three quarters of the labelled documents at most."""
    labels = _table(spark, folder, "labels").where(~_held_out("doc_id", 4, 2))
    return toxicity.fit(_table(spark, folder, "documents"), labels, "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    machine = toxicity_model(spark, folder)
    docs = _table(spark, folder, "documents")
    scored = docs.select("doc_id", _held_out("doc_id", 4, 2).alias("held_out"), toxicity.score(docs["text"], machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_held_out("doc_id", 5, 0))
    model = quality.fit(docs, labels, "quality")
    scored = docs.select("doc_id", _held_out("doc_id", 5, 0).alias("held_out"), quality.score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language: doc_id, held_out, lang_pred, score, and all languages with their shares."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~_held_out("doc_id", 4, 2)))
    found = docs.select("doc_id", _held_out("doc_id", 4, 2).alias("held_out"), language.predict(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.languages", "found.shares")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that also start earlier in the corpus."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "result.n_bytes",
        (F.col("result.n_bytes") - F.octet_length("result.kept")).cast("long").alias("n_removed"),
        F.size("result.spans").cast("long").alias("n_spans"),
        F.sha2("result.kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, by links."""
    return similar.similar_documents(_table(spark, folder, "documents"), similar.Rule(words=3, percent=90))


#: Rules for the crawl: pages of .com are wanted but for the English part of example.com,
#: of which only www is; of .net neither Spanish nor French pages are.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the url rule that fits best, and its verdict."""
    pages = _table(spark, folder, "pages").select("page_id", url_rules.host(F.col("url")).alias("host"), url_rules.path(F.col("url")).alias("path"))
    judged = pages.withColumn("judged", url_rules.judge(F.col("host"), F.col("path"), url_rules.trie(URL_RULES)))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in random order, repeated or left out so that small sources weigh more than their size."""
    return mixing.mix(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark: doc_id, item_id, score and overlaps."""
    return benchmark.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents: doc_id, paragraph, family, probability, similarity."""
    return licences.find_notices(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, stored: str | None = None) -> DataFrame:
    """Every document's number of tokens, and whether it is too long for one training example.

    ``tokenizers`` is the folder of the vocabulary files, by default that in TOKENIZER_DIR.
    Counts are kept in ``stored``, to be used again by later runs; without it
    this run starts from an empty cache.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = token_counts.Vocabulary.read(path, by_word=True)
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary, stored or run_folder(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
