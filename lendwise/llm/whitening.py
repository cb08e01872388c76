"""Whitening of embeddings, with covariances found by polarisation.

The covariance of two dimensions follows from three variances: of each dimension and of their sum. So Spark only
adds up squares, one sum for every dimension and one for every pair of them. Vectors are taken as fixed-point
integers and centred before squaring, which makes all sums exact, whatever the order of the rows. What reaches
Spark's driver depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.frames import map_batches

#: Fixed point: an entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
_LARGEST = float(1 << 62)
#: Rows that are worked on at once, which bounds the memory of a task.
_ROWS = 2048


def fixed_point(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of all vectors as integers, where each vector starts (with the end appended), and which can be used.

    A vector cannot be used if it is NULL or holds a NULL, an infinity, a NaN or an entry too large for a long.
    """
    length = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    start = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    entries = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(entries * SCALE) + SHIFT  # a NULL entry is a NaN here
    good = np.abs(scaled) < _LARGEST
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[np.repeat(np.arange(len(length)), length)[~good]] = False
    return np.where(good, scaled, 0).astype(np.int64), start, usable


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Identifiers and fixed-point rows of the usable vectors with ``size`` entries."""
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            entries, start, usable = fixed_point(batch.column("vector"))
            rows = np.flatnonzero(usable & (np.diff(start) == size))
            if len(rows):
                yield batch.column("vec_id").take(pa.array(rows)), entries[start[rows][:, None] + np.arange(size)]


def square_sums(y: np.ndarray) -> list[np.ndarray]:
    """For each dimension i, exact sums of y_i squared and of (y_i + y_j) squared for all later j."""
    largest = 2 * int(np.abs(y).max(initial=0))
    if len(y) * largest * largest >= 1 << 63:
        if len(y) > 1:
            half = len(y) // 2
            return [a + b for a, b in zip(square_sums(y[:half]), square_sums(y[half:]))]
        y = y.astype(object)
    sums = []
    for i in range(y.shape[1]):
        terms = y[:, i:] + y[:, i:i + 1]
        terms[:, 0] = y[:, i]
        sums.append((terms * terms).sum(axis=0).astype(object))
    return sums


def _totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of usable vectors of the commonest length, and their sums per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                entries, start, usable = fixed_point(whole.column("vector").slice(at, _ROWS))
                length = np.diff(start)
                for size in np.unique(length[usable]).tolist():
                    rows = np.flatnonzero(usable & (length == size))
                    x = entries[start[rows][:, None] + np.arange(size)]
                    if len(x) * int(np.abs(x).max(initial=0)) >= 1 << 63:
                        x = x.astype(object)
                    found = np.array([len(rows), *x.sum(axis=0)], object)
                    sums[size] = sums.get(size, 0) + found
        for size, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * (size + 1), pa.int32()), pa.array(range(size + 1), pa.int32()),
                                              pa.array([int(v) for v in found], pa.decimal128(38, 0))], names=["size", "place", "total"])

    parts = map_batches(vectors.select("vector"), add, "size int, place int, total decimal(38,0)")
    sums = parts.groupBy("size", "place").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    found = (sums.groupBy("size").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
             .orderBy(F.col("totals")[0]["total"].desc(), F.col("size").desc()).first())
    n, *rest = [int(t["total"]) for t in found["totals"]] if found else [0]
    return n, rest


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix of the fixed-point vectors, each entry exact before it is rounded to a double."""
    size, centre = len(sums), [s // n for s in sums]

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, size):
            found = square_sums(x - np.array(centre))
            total = found if total is None else [a + b for a, b in zip(total, found)]
        for i, row in enumerate(total or []):
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(row), pa.int32()), pa.array(range(i, size), pa.int32()),
                                              pa.array([int(v) for v in row], pa.decimal128(38, 0))], names=["i", "j", "total"])

    parts = map_batches(vectors, square, "i int, j int, total decimal(38,0)")
    squares = {(r["i"], r["j"]): int(r["total"]) for r in parts.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    left = [s % n for s in sums]  # what the centred vectors still add up to

    def spread(i: int, j: int) -> int:
        """n squared times the variance of dimension i, or of the sum of i and j."""
        return n * squares[i, j] - (left[i] if i == j else left[i] + left[j]) ** 2

    own, matrix = [spread(i, i) for i in range(size)], np.empty((size, size))
    for i in range(size):
        matrix[i, i] = own[i] / (n * n)
        for j in range(i + 1, size):
            matrix[i, j] = matrix[j, i] = (spread(i, j) - own[i] - own[j]) / (2 * n * n)
    return matrix


class Whitening(NamedTuple):
    """``axes`` has one unit eigenvector per column, by falling eigenvalue; ``values`` has these. A component without
    variance has the value 0."""

    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - S for every row, exact."""
        y = x - np.array([s // self.n for s in self.sums])
        if self.n * (int(np.abs(y).max(initial=0)) + 1) >= 1 << 62:
            y = y.astype(object)
        return y * self.n - np.array([s % self.n for s in self.sums])

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN along components without variance."""
        along = (centred / self.n).astype(np.float64) @ self.axes
        return np.divide(along, np.sqrt(self.values), out=np.full(along.shape, np.nan), where=self.values > 0)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The first components of all usable vectors, or None if there are none."""
    n, sums = _totals(vectors)
    if not sums:
        return None
    matrix = covariance(vectors, n, sums)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(matrix))
    return Whitening(n, sums, np.where(values > trace * len(sums) * np.finfo(float).eps, values, 0.0), axes, trace)


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference.

    Components without variance do not count; None if there are no others.
    """
    live = np.flatnonzero(model.values)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(live) + 1, len(live) + 1))
        for _, x in _matrices(batches, len(model.sums)):
            w = np.column_stack([np.ones(len(x)), model.project(model.centred(x))[:, live]])
            total += w.T @ w
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                         names=["i", "j", "total"])

    if not len(live):
        return None
    total = np.zeros((len(live) + 1, len(live) + 1))
    for r in map_batches(vectors, multiply, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r["i"], r["j"]] = r["total"] / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(live))).max())


def whiten(table: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector along the first ``components`` principal components.

    One row per vector and component: vec_id, component (from 1, by falling variance), n (vectors in the fit),
    deviation (squared distance from the mean in fixed point, times n squared; NULL if too large for a long), whitened,
    explained (the component's share of the variance) and identity_error, one value for all.

    Vectors that are NULL or hold a NULL or a value that is not finite are left out, and so are vectors of another
    length than most. Repeated rows count and return as often as they occur. ``whitened`` is NULL along a component
    without variance, and ``explained`` if nothing varies at all. Without vectors there are no rows.
    """
    vectors = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = T.StructType([vectors.schema["vec_id"], *(T.StructField(c, kind) for c, kind in (
        ("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()), ("whitened", T.DoubleType()),
        ("explained", T.DoubleType()), ("identity_error", T.DoubleType())))])
    model = fit(vectors, components)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    error, k = identity_error(vectors, model), len(model.values)
    share = model.values / model.trace if model.trace else np.full(k, np.nan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches, len(model.sums)):
            centred = model.centred(x)
            exact = centred if len(model.sums) * int(np.abs(centred).max(initial=0)) ** 2 < 1 << 63 else centred.astype(object)
            deviation = [int(d) if d < 1 << 63 else None for d in (exact * exact).sum(axis=1).tolist()]
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), model.n)), pa.array(deviation, pa.int64()).take(pa.array(rows)),
                pa.array(model.project(centred).ravel(), from_pandas=True), pa.array(np.tile(share, len(x)), from_pandas=True),
                pa.array([error] * len(rows), pa.float64())], names=schema.names)

    return map_batches(vectors, place, schema)
