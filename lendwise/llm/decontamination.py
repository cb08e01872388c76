"""Benchmark items inside documents, found by MinHash containment.

An item is a few dozen words and a document can be thousands, so their Jaccard similarity says nothing; what counts
is the share of the item's shingles that the document contains. Items are partitioned by size, and each partition
keeps just as many of an item's smallest shingle hashes as needed: a document that contains the wanted share of an
item must contain one of them. Documents that do are verified on all shingles of the item. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.frames import by_name, by_number, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Upper limits of the item sizes, in shingles, of each partition but the last.
SIZES = (8, 16, 32, 64, 128, 256, 512, 1024)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, shorter: tuple[int, ...] = ()) -> Column:
    """Hashes of every five successive words, lower-cased and without punctuation.

    A shorter text is one shingle; a text without a word, or NULL, has none. ``shorter`` adds the shingles of so many
    words, to find items of that length.
    """
    words = _words(text)

    def combine(hashes: Column) -> Column:
        def every(size: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(1)))
            return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, size)))

        return F.when(F.size(hashes) > 0, F.concat(*map(every, (SHINGLE_WORDS, *shorter))))

    # The words' hashes are handed on as an array's only element, which keeps them from being worked out for every start.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), combine)[0]


def _sketch(shingles: Column, containment: float) -> Column:
    """The smallest hashes of an item, one more than the most that a document containing it may lack."""
    ordered, size = F.array_sort(shingles), F.size(shingles)
    kept = F.when(F.lit(False), 0)
    for most in SIZES:
        kept = kept.when(size <= most, math.floor((1 - containment) * most + 1e-9) + 1)
    return F.slice(ordered, 1, kept.otherwise(F.floor((1 - containment) * size + 1e-9).cast("int") + 1))


def _row(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("hash"))


def _contained(docs: DataFrame, items: DataFrame, containment: float, id_col: str, text_col: str, item_id: str,
               item_text: str) -> DataFrame:
    """(row, item_id, item_shingles, found) of every document that contains an item."""
    wanted = stored(items.select(F.col(item_id).alias("item_id"), F.size(_words(F.col(item_text))).alias("words"),
                                 F.array_distinct(shingle_hashes(F.col(item_text))).alias("shingles"))
                    .where("shingles IS NOT NULL").distinct(), "items")
    shorter = tuple(r["words"] for r in wanted.where(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect())  # 1 to 4
    sketch = wanted.select("item_id", F.explode(_sketch(F.col("shingles"), containment)).alias("shingle"))
    texts = docs.select(_row(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    seen = texts.select("row", F.explode(shingle_hashes(F.col("text"), shorter)).alias("shingle"))
    candidates = stored(seen.join(sketch, "shingle").select("row", "item_id").distinct(), "candidates")
    near = texts.join(candidates.select("row").distinct(), "row", "left_semi").select(
        "row", shingle_hashes(F.col("text"), shorter).alias("held")).dropDuplicates(["row"])
    found = near.join(candidates, "row").join(wanted, "item_id").select(
        "row", "item_id", F.size("shingles").alias("item_shingles"), F.size(F.array_intersect("shingles", "held")).alias("found"))
    return found.where(F.col("found") >= F.lit(containment - 1e-9) * F.col("item_shingles"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_col: str = "doc_id",
                    text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item that it contains: doc_id, item_id, containment (share of the item's shingles).

    An item of fewer than five words is contained where these words follow each other. Items without a word and NULL
    texts match nothing. Repeated rows count once.
    """
    return _contained(docs, items, containment, id_col, text_col, item_id, item_text).select(
        F.col("row.id").alias("doc_id"), "item_id", (F.col("found") / F.col("item_shingles")).alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_col: str = "doc_id",
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    rows, names = by_number(docs)
    id_col, text_col = names[id_col], names[text_col]
    found = _contained(rows, items, containment, id_col, text_col, item_id, item_text).select(F.col("row").alias("_row")).distinct()
    return by_name(rows.join(found, _row(id_col, text_col) == F.col("_row"), "left_anti"), names)
