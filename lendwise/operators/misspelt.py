"""Accounts that repeat another one with a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ["first_name", "last_name", "email"]
#: Divides the three values in one text; it is never deleted from it.
_BORDER = "\0"


def _one_less(text: Column) -> Column:
    """``text`` and every text that is left when one of its characters goes."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        F.substring(text, i, F.lit(1)) != _BORDER, F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.filter(F.concat(F.array(text), shorter), lambda t: t.isNotNull()))


def misspelt_duplicates(users: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of accounts whose names and email differ in at most ``max_edits`` characters, upper and lower case being equal.

    If two texts are so close, then deleting at most ``max_edits`` characters from each leaves a common rest. So every
    distinct text is stored under the hashes of all its rests, texts that share one are compared in full, and nothing
    else is. The number of rests grows with the length to the power of ``max_edits``. Equal accounts are one text until
    the pairs are written out. The rests take many times the room of the accounts, so they are always sorted and merged:
    Spark would judge them by the size of the accounts and send them whole to every executor.
    """
    whole = F.concat_ws(_BORDER, *[F.lower(c) for c in NAMES])
    complete = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & (F.col("email") != "")
    accounts = users.where(complete).select("user_id", whole.alias("_text"))
    rests = F.array(F.col("_text"))
    for _ in range(max_edits):
        rests = F.array_distinct(F.flatten(F.transform(rests, _one_less)))
    texts = accounts.select("_text").distinct().select("_text", F.explode(F.transform(rests, lambda r: F.xxhash64(r))).alias("_rest"))
    a, b = texts.select(F.col("_text").alias("_a"), "_rest"), texts.select(F.col("_text").alias("_b"), "_rest")
    parts = [F.split(c, _BORDER) for c in ("_a", "_b")]
    edits = sum((F.levenshtein(parts[0][i], parts[1][i]) for i in range(len(NAMES))), F.lit(0))
    close = a.join(b.hint("merge"), "_rest").where("_a < _b").select("_a", "_b").distinct().withColumn("edits", edits).where(F.col("edits") <= max_edits)
    left, right = (accounts.select(F.col("user_id").alias(i), F.col("_text").alias(t)) for i, t in (("_i", "_a"), ("_j", "_b")))
    different = close.join(left, "_a").join(right, "_b").select("_i", "_j", "edits")
    equal = left.join(right, F.col("_a") == F.col("_b")).where("_i < _j").select("_i", "_j", F.lit(0).alias("edits"))
    return different.unionByName(equal).select(F.least("_i", "_j").alias("user_id"), F.greatest("_i", "_j").alias("other_user_id"),
                                               F.col("edits").cast("int").alias("edits"))
