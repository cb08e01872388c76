"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept, and its decisions take effect: documents of no known language
go, then copies, near copies and documents that hold a benchmark item; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.llm import stages
from lendwise.llm.frames import stored

STAGES = [
    ("language", stages.known_language),
    ("exact copies", stages.without_exact_copies),
    ("near copies", stages.without_near_copies),
    ("benchmark items", stages.without_benchmark_items),
    ("packing", stages.packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents in ``folder``; what a stage returns is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
