"""The corpus jobs over the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import (collocations, decontamination, exact_dedup, language_id, main_text, masked_lm, near_dedup, packing, pieces,
                          sharding, toxicity, whitening)

SHARDS = 24


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, white space aside; the longest original is preferred."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), prefer_longest=True)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 shards whose counts differ by one at most."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised, in as few sequences of 2048 ids as best-fit finds."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def _remainder(divisor: int) -> Column:
    """Documents are split for learning and testing by a checksum of their identifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels of the two thirds that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    scored = toxicity.score(docs, toxicity.learn(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document reads to a network trained on all of them: its log-probability for each character, and the sum."""
    tokens = masked_lm.tokenized(_table(spark, folder, "documents"), tokenizer_file())
    return masked_lm.score(tokens, masked_lm.train(tokens)).select("doc_id", F.col("per_char").alias("score"), "log_likelihood", "n_chars")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to, and which one stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most, whitened."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """For each language the 2000 phrases whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return pieces.digests(_table(spark, folder, "documents"), piece_model_file())
