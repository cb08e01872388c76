"""Exact duplicates by sorting whole texts.

Texts are compared without their ASCII white space. Sampled splitters cut the ordered texts into
ranges, each task sorts its range (spilling to disk when it must), and equal texts then stand next
to each other, where neighbours are compared in full. A large group of copies simply spans several
ranges, since the order goes on by length and identifier; only the first and last group of each
range can continue in another one, and those few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import by_name, by_number, map_batches, stored

#: Characters that do not count when texts are compared: space, tab, line feed, vertical tab,
#: form feed, carriage return.
IGNORED = " \t\n\x0b\x0c\r"
#: Splitters are compared by this many leading characters before a hash of the whole text.
SPLITTER_CHARS = 32

#: What is found out about each row, besides its own columns.
_FOUND = T.StructType([
    T.StructField("_keep", T.LongType()), T.StructField("_size", T.LongType()), T.StructField("_first", T.BooleanType()),
    T.StructField("_sha", T.StringType()), T.StructField("_edge", T.BooleanType()), T.StructField("_task", T.IntegerType())])


def without_space(text: Column) -> Column:
    """``text`` with every ASCII white-space character deleted; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in IGNORED:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _groups(rows: pa.Table, counts: np.ndarray, first: bool, last: bool, task: int) -> pa.Table:
    """Results for whole runs of equal texts, each row standing for ``counts`` rows; a task's outermost runs are marked as edges."""
    starts = np.flatnonzero(rows.column("_new").to_numpy())
    sizes = np.diff(np.append(starts, rows.num_rows))
    run = np.repeat(np.arange(len(starts)), sizes)
    head = np.repeat(starts, sizes)
    out = rows.drop_columns(["_new", "_sha", "_id"])
    for name, values in (("_keep", pc.take(rows.column("_id"), pa.array(head))), ("_size", pa.array(np.repeat(np.add.reduceat(counts, starts), sizes))),
                         ("_first", pa.array(head == np.arange(rows.num_rows))),
                         ("_sha", pc.take(rows.column("_sha"), pa.array(head))),
                         ("_edge", pa.array((first & (run == 0)) | (last & (run == len(starts) - 1)))),
                         ("_task", pa.array(np.full(rows.num_rows, task, np.int32)))):
        out = out.append_column(name, values)
    return out


def _compare_neighbours(batches: Iterator[pa.RecordBatch], heads_only: bool) -> Iterator[pa.Table]:
    """Rows arrive sorted; a run of equal texts is held back (without ``_body``) until it ends.

    With ``heads_only`` just its first row and the number of rows are held, so that copies take no memory.
    """
    task, before, held, counts, first = TaskContext.get().partitionId(), None, None, np.zeros(0, np.int64), True
    for batch in batches:
        if not batch.num_rows:
            continue
        body = batch.column("_body")
        new = np.ones(batch.num_rows, bool)
        new[0] = before is None or body[0].as_py() != before
        new[1:] = pc.not_equal(body[1:], body[:-1]).to_numpy(zero_copy_only=False)
        before = body[-1].as_py()
        sha = [None] * batch.num_rows
        for i in np.flatnonzero(new).tolist():
            sha[i] = hashlib.sha256(body[i].as_buffer()).hexdigest()
        rows = pa.Table.from_batches([batch]).drop_columns(["_body"])
        rows = rows.append_column("_new", pa.array(new)).append_column("_sha", pa.array(sha, pa.string()))
        if heads_only:
            starts = np.flatnonzero(new)
            counts[-1:] += starts[0] if len(starts) else len(new)
            counts = np.append(counts, np.diff(np.append(starts, len(new)))[:len(starts)])
            if not len(starts):
                continue
            rows = rows.filter(pa.array(new))
        else:
            counts = np.append(counts, np.ones(len(new), np.int64))
        held = pa.concat_tables([held, rows]) if held is not None else rows
        open_run = int(np.flatnonzero(held.column("_new").to_numpy())[-1])
        if open_run:
            yield _groups(held.slice(0, open_run), counts[:open_run], first, False, task)
            held, counts, first = held.slice(open_run), counts[open_run:], False
    if held is not None:
        yield _groups(held, counts, first, True, task)


def _compared(docs: DataFrame, columns: list[str], id_col: str, text_col: str, prefer_longest: bool,
              heads_only: bool) -> DataFrame:
    """``columns`` of the rows with ``_FOUND``; only the first row of each run with ``heads_only``."""
    text = F.col(text_col)
    size = F.char_length(F.coalesce(text, F.lit(""))) if prefer_longest else F.lit(0)
    body = without_space(text)
    needed = [F.col(c) for c in dict.fromkeys([*columns, id_col, text_col])]
    ranged = docs.select(*needed).repartitionByRange(
        F.substring(body, 1, SPLITTER_CHARS), F.xxhash64(body), -size, F.asc_nulls_last(id_col))
    ordered = (ranged.select(*columns, F.col(id_col).alias("_id"), (-size).alias("_rank"), body.alias("_body"))
               .withColumns({"_head": F.substring("_body", 1, SPLITTER_CHARS), "_hash": F.xxhash64("_body")})
               .sortWithinPartitions("_head", "_hash", "_body", "_rank", F.asc_nulls_last("_id"))
               .select(*columns, "_id", "_body"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _compare_neighbours(batches, heads_only):
            if heads_only:
                rows = rows.filter(rows.column("_first"))
            yield from rows.combine_chunks().to_batches()

    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField("_keep", docs.schema[id_col].dataType), *_FOUND[1:]])
    return stored(map_batches(ordered, compare, schema), "compared")


def _spanning(compared: DataFrame) -> DataFrame:
    """Texts whose run goes on in another task: at most two runs of each task, so at most two rows for each."""
    return (compared.where("_edge AND _first").groupBy("_sha")
            .agg(F.min_by("_keep", "_task").alias("_all_keep"), F.sum("_size").alias("_all_size"),
                 F.min("_task").alias("_first_task"), F.count(F.lit(1)).alias("_runs"))
            .where("_runs > 1").drop("_runs"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefer_longest: bool = False) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: doc_id, keep_id, group_size (documents with this text), kept (true for exactly one row
    of a group), text_sha256 (of the text without white space). The smallest identifier stays; with
    ``prefer_longest`` the longest original text does, and the identifier decides ties. NULL texts
    count as empty, so all blank texts are one group. A NULL identifier stays only if no other does.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    compared = _compared(rows, ["doc_id"], "doc_id", "text", prefer_longest, heads_only=False)
    return compared.join(F.broadcast(_spanning(compared)), "_sha", "left").select(
        "doc_id",
        F.when(F.col("_first_task").isNotNull(), F.col("_all_keep")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_all_size", "_size").alias("group_size"),
        (F.col("_first") & (F.col("_task") == F.coalesce("_first_task", "_task"))).alias("kept"),
        F.col("_sha").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             prefer_longest: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    rows, names = by_number(docs)
    heads = _compared(rows, list(names.values()), names[id_col], names[text_col], prefer_longest, heads_only=True)
    spanning = F.broadcast(_spanning(heads).select("_sha", "_first_task"))
    alone = heads.join(spanning, "_sha", "left").where("_first_task IS NULL OR _first_task = _task")
    return by_name(alone, names)
