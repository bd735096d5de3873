"""Token counts against the tokenizer itself, and what the cache keeps.  Texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

from kirana.llm import token_counts
from kirana.llm.queries import document_tokens
from kirana.llm.token_counts import Vocabulary, count_tokens

TEXTS = [None, "", " ", "It's  a\tTEST of\n\nwords.", "a  b", "a b", "<|endoftext|> said <|ENDOFTEXT|>", "İstanbul été été",
         "word " * 90_000, "x" * 3000, "It's  a\tTEST of\n\nwords."]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("content", F.lit("extra")).withColumn("n_tokens", F.lit(1)).repartition(3)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "counts")


def test_counts_equal_the_tokenizer(spark, folder):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    alone = Tokenizer.from_file(path)
    found = count_tokens(documents(spark, TEXTS), Vocabulary.read(path, by_word=True), folder)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    expected = {(i, len((t or "").encode()), len(alone.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)}
    assert {tuple(r) for r in found.collect()} == expected


def test_sentence_pieces(spark, folder):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    alone = SentencePieceProcessor(model_file=path)
    found = count_tokens(documents(spark, TEXTS), Vocabulary.read(path), folder)
    assert {(r.doc_id, r.n_tokens) for r in found.collect()} == {(i, len(alone.encode(t or ""))) for i, t in enumerate(TEXTS)}


def test_only_new_texts_are_encoded(spark, folder):
    vocabulary = Vocabulary.read(tokenizer_file("word_bpe_49k.json"), by_word=True)
    other = Vocabulary.read(tokenizer_file("byte_bpe_50k.json"))

    def stored():
        return spark.read.parquet(f"{folder}/load=*").groupBy("tokenizer").count().collect()

    for limit in ("1000000", "0"):
        spark.conf.set("kirana.lookup.broadcastRows", limit)
        count_tokens(documents(spark, ["one", "two", "two "]), vocabulary, folder)
        count_tokens(documents(spark, ["two", "one", "three", None]), vocabulary, folder)
        assert {r["count"] for r in stored()} == {4}  # "two " counts as "two"
    spark.conf.unset("kirana.lookup.broadcastRows")
    assert count_tokens(documents(spark, ["one"]), other, folder).first().n_tokens == 1
    assert sorted(r["count"] for r in stored()) == [1, 4]
    spoilt = spark.read.parquet(f"{folder}/load=*").withColumn("n_tokens", F.col("n_tokens") + 100)
    spoilt.write.parquet(f"{folder}/{token_counts.new_part()}")
    assert count_tokens(documents(spark, ["one"]), other, folder).first().n_tokens == 101


def test_empty_table(spark, folder):
    vocabulary = Vocabulary.read(tokenizer_file("word_bpe_49k.json"), by_word=True)
    for _ in range(2):
        assert count_tokens(documents(spark, TEXTS).limit(0), vocabulary, folder).count() == 0


def test_query(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    alone = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = document_tokens(spark, odd, stored=str(tmp_path / "counts"))
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    counts = [len(alone.encode(r.text or "", add_special_tokens=False)) for r in rows]
    expected = sorted((r.doc_id, len((r.text or "").encode()), n, n > 2048) for r, n in zip(rows, counts))
    assert sorted(map(tuple, found.collect())) == expected
