"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring of cells; a document hashes to a cell and belongs to the next
point clockwise. Shards hold a bounded number of documents: what a full shard cannot take moves on
clockwise to the next one with room. Balance is thus guaranteed, and a change of the number of shards
moves few documents besides those that must move.

Spark counts the documents of each cell, a small plan over those counts (their number is fixed) gives
ranges of each cell to shards, and each document finds its range by its rank within the cell.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
POINTS_PER_SHARD = 128


def _owners(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """The ring's points in order: their cells and the shards that own them."""
    cells = [(int.from_bytes(hashlib.sha256(f"{s}:{i}".encode()).digest()[:8], "big") >> (64 - CELL_BITS), s)
             for s in range(shards) for i in range(points)]
    ring = np.array(sorted(cells))
    return ring[:, 0], ring[:, 1]


def plan_ring(counts: dict[int, int], shards: int, slack: float = 0.0,
              points: int = POINTS_PER_SHARD) -> list[tuple[int, int, int, int, int]]:
    """Ranges (cell, first rank, end rank, shard, first slot) that place every document.

    A shard holds at most (1 + slack) times its even share. With no slack the shares are exact:
    counts differ by one at most.
    """
    total = sum(counts.values())
    if slack:
        room = np.full(shards, int(np.ceil(total / shards * (1 + slack))))
    else:
        room = total // shards + (np.arange(shards) < total % shards)
    at, owner = _owners(shards, points)
    used, ranges, moving = np.zeros(shards, np.int64), [], []

    def put(cell: int, start: int, n: int, shard: int) -> int:
        n = int(min(n, room[shard] - used[shard]))
        if n > 0:
            ranges.append((cell, start, start + n, int(shard), int(used[shard])))
            used[shard] += n
        return max(n, 0)

    for cell in sorted(counts):  # first everyone at home, as far as there is room
        point = int(np.searchsorted(at, cell)) % len(at)
        done = put(cell, 0, counts[cell], owner[point])
        if done < counts[cell]:
            moving.append((cell, done, counts[cell] - done, point))
    for cell, start, left, point in moving:
        while left:
            point = (point + 1) % len(at)
            done = put(cell, start, left, owner[point])
            start, left = start + done, left - done
    return ranges


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0, id_col: str = "doc_id",
                    text_col: str = "text", points: int = POINTS_PER_SHARD) -> DataFrame:
    """Every document with its shard and its slot there (gapless from 0).

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot. A NULL text has no
    bytes; documents that share an identifier or have none are placed like any other.
    """
    spark = docs.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - CELL_BITS).cast("int")
    counts = docs.groupBy(cell.alias("cell")).count()
    # One row per cell of the ring at most: 2**CELL_BITS, whatever the number of documents.
    plan = plan_ring({r["cell"]: r["count"] for r in counts.collect()}, shards, slack, points)
    ranges = spark.createDataFrame(plan, "cell int, first long, end long, shard int, slot0 long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), cell.alias("cell"))
    order = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - F.lit(1).cast("long"))
    placed = ranked.join(F.broadcast(ranges), (ranked["cell"] == ranges["cell"]) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("end")))
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("slot0") + F.col("rank") - F.col("first")).alias("slot"))
