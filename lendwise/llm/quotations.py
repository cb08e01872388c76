"""Conversations from messages that quote each other.

Quoted lines start with one ``>`` for each level. Each line is hashed without markers, case and extra white space, and
linked to the last earlier message of the thread that wrote it itself. A message answers the one that most of its
outermost linked quotes come from; following these links leads to the message that began the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.frames import stored

_MARKERS = r"^\s*(?:>\s?)+"


def _lines(text: Column) -> Column:
    """(level, hash) of every line with a letter or digit."""
    # One step after the other: Spark would work out a value again for each use within one step.
    marked = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), F.regexp_extract(x, _MARKERS, 0).alias("markers")))
    plain = F.transform(marked, lambda x: F.struct(
        F.length(F.regexp_replace(x["markers"], "[^>]", "")).alias("level"),
        F.lower(F.trim(F.regexp_replace(F.substring(x["line"], F.length(x["markers"]) + 1, F.length(x["line"])), r"\s+", " "))).alias("plain")))
    said = F.filter(plain, lambda x: x["plain"].rlike(r"[\p{L}\p{N}]"))
    return F.transform(said, lambda x: F.struct(x["level"], F.xxhash64(x["plain"]).alias("hash")))


def own_text(text: Column) -> Column:
    """``text`` without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda x: ~x.rlike(r"^\s*>")), "\n"))


def conversations(messages: DataFrame, id_col: str = "message_id", thread_col: str = "thread", order_col: str = "sent",
                  text_col: str = "text") -> DataFrame:
    """Every message with its place in a conversation: conversation, depth, message_id, parent_id, thread, text (its own).

    ``conversation`` is the message that began it and ``depth`` the number of replies from there; the rows are sorted by
    both, so each conversation reads in reply order. A message that quotes nothing known begins one.

    Only rows that are equal in thread, identifier, order and text count as one message. Identifiers may be missing or
    repeat, in other threads or the same; message_key, parent_key and conversation_key tell such messages apart. NULL
    texts are empty.
    """
    # Quotes are many times the messages' own texts, so only the hashes of their lines go any further.
    whole = F.struct(F.col(thread_col).alias("thread"), F.col(id_col).alias("id"), F.col(order_col).alias("sent"), F.xxhash64(text_col).alias("text"))
    read = messages.select(
        F.md5(F.to_json(whole).cast("binary")).alias("key"),
        F.struct(F.col(id_col).alias("message_id"), F.col(thread_col).alias("thread"), F.col(order_col).alias("sent"),
                 own_text(F.coalesce(text_col, F.lit(""))).alias("text"),
                 F.array_distinct(_lines(F.coalesce(text_col, F.lit("")))).alias("lines")).alias("m"))
    rows = stored(read.groupBy("key").agg(F.min("m").alias("m")).select("key", "m.*"), "messages")
    lines = rows.select("key", "message_id", "thread", "sent", F.explode("lines").alias("line")).select("key", "message_id", "thread", "sent", "line.level", "line.hash")
    before = Window.partitionBy("thread", "hash").orderBy("sent", "message_id", "key").rowsBetween(Window.unboundedPreceding, -1)
    wrote = F.when(F.col("level") == 0, F.struct("sent", "message_id", "key"))
    quoted = lines.withColumn("source", F.last(wrote, ignorenulls=True).over(before)).where("level > 0 AND source.key != key")
    best = F.struct(-F.col("level"), F.col("n"), F.col("source"))
    parents = (quoted.groupBy("key", "level", "source").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max_by("source", best).alias("parent"))
               .select("key", F.col("parent.key").alias("parent_key"), F.col("parent.message_id").alias("parent_id")))
    linked = stored(rows.select("key").join(parents, "key", "left"), "parents")
    up = linked.select("key", F.coalesce("parent_key", "key").alias("first"), F.col("parent_key").isNotNull().cast("int").alias("depth"))
    while True:  # each pass doubles the distance that is followed
        up = stored(up, "links")
        over = up.where("depth > 0").select(F.col("key").alias("first"), F.col("first").alias("next"), F.col("depth").alias("more"))
        if up.join(over, "first").isEmpty():
            break
        up = up.join(over, "first", "left").select("key", F.coalesce("next", "first").alias("first"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    began = rows.select(F.col("key").alias("first"), F.col("message_id").alias("conversation"))
    told = rows.join(linked, "key").join(up, "key").join(began, "first").select(
        "conversation", "depth", "message_id", "parent_id", "thread", "text", F.col("key").alias("message_key"), "parent_key", F.col("first").alias("conversation_key"))
    order = ["conversation", "conversation_key", "depth", "message_id", "message_key"]
    return told.repartitionByRange(*order).sortWithinPartitions(*order)
