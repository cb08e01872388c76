"""Packing documents into training sequences by planning over a histogram of lengths.

Best-fit decreasing is run over counts of equal lengths instead of documents, so the plan's size depends
on the sequence length alone. Documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import map_batches, slices, stored
from lendwise.llm.tokens import encoder

#: Pieces of one length are ranked in so many parts, so that a common length is not one task.
PARTS = 128
END_ID = 0
_RANK_BITS = 44


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's ids, closed by id 0, as pieces of at most ``capacity``: (doc_id, piece, start, length, ids_crc32).

    Only longer documents are cut; then every piece is full but the first, which takes what is left over.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in slices(batches):
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), END_ID], "<u4")
                total, at, k = len(ids), 0, 0
                while at < total:
                    n = (total - at) % capacity or capacity
                    row.append(i), piece.append(k), start.append(at), length.append(n)
                    crc.append(zlib.crc32(ids[at:at + n]))
                    at, k = at + n, k + 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    return map_batches(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of lengths.

    Rows: length, first rank, first sequence, pieces per sequence, offset of the first one. The pieces of
    a row fill consecutive sequences, so many next to each other in each.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges of sequences (first, how many)
    rooms, sequences, plan = 0, 0, []  # rooms: a bit for each room left that some sequence has

    def leave(room: int, first: int, n: int) -> None:
        nonlocal rooms
        if room and n:
            free.setdefault(room, []).append((first, n))
            rooms |= 1 << room

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, n = free[room].pop()
                if not free[room]:
                    rooms &= ~(1 << room)
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            used = min(n, left // each)
            if not used:
                each, used = left, 1
            plan.append((length, rank, first, each, capacity - room))
            leave(room - each * length, first, used)
            leave(room, first + used, n - used)
            rank, left = rank + each * used, left - each * used
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Places every piece of every document: the columns of ``token_pieces``, sequence_id and offset.

    A sequence holds at most ``capacity`` ids, gapless from offset 0. A NULL or empty text is its closing
    id alone. Repeated rows are packed as often as they occur.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, id_col, text_col).withColumn("part", part), "pieces")
    # At most capacity * PARTS rows, whatever the number of documents.
    sizes = pieces.groupBy("length", "part").count().toPandas()
    table = np.zeros((capacity + 1, PARTS), np.int64)
    table[sizes["length"], sizes["part"]] = sizes["count"]
    before = np.cumsum(table, axis=1) - table
    plan = plan_sequences({n: int(c) for n, c in enumerate(table.sum(axis=1)) if c}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast((before, plan))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        starts = (plan[:, 0] << _RANK_BITS) + plan[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() - 1 + before[length, batch.column("part").to_numpy()]
            slot = plan[np.searchsorted(starts, (length << _RANK_BITS) + rank, "right") - 1]
            along, within = np.divmod(rank - slot[:, 1], slot[:, 3])
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(slot[:, 2] + along), pa.array(slot[:, 4] + within * length)],
                                             names=[f.name for f in schema])

    schema = T.StructType([*(pieces.schema[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return map_batches(pieces.withColumn("rank", F.row_number().over(order)), place, schema)
