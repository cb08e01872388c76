"""The steps of the corpus pipeline: documents in, the documents that stay out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.llm import decontamination, exact_dedup, jobs, language_id, near_dedup, packing


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages; those without a letter or in no such language go."""
    return language_id.without_rejected(docs, language_id.learn(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside: the longest original, then the smallest identifier."""
    return exact_dedup.without_exact_duplicates(docs, prefer_longest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_dedup.without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return decontamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_file())
