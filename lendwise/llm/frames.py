"""Storing intermediate tables and handing texts to vectorised functions."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lendwise
from lendwise.session import shared_dir

#: Texts are worked on in slices of about this many bytes, which bounds the memory of a task
#: by this and the longest single text.
SLICE_BYTES = 1 << 19


_with_package: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow``, after making sure that the executors have this package."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _with_package:
        root = Path(lendwise.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="lendwise-")) / "lendwise_package.zip"
        with zipfile.ZipFile(archive, "w") as package:
            for module in root.rglob("*.py"):
                package.write(module, module.relative_to(root.parent))
        context.addPyFile(str(archive))
        _with_package.add(context.applicationId)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the folder shared by the cluster, and read back.

    Later steps start from the files, so neither a second use nor a lost executor repeats the
    work before them.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_number(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns named by number, and these names by the columns' own.

    No column of a caller's table can then clash with one that a job adds.
    """
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def by_name(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns that ``by_number`` renamed, under their own names."""
    return df.select(*[F.col(number).alias(name) for name, number in names.items()])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about SLICE_BYTES of ``column``; a row is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the end appended)."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data and at[-1] > at[0] else np.empty(0, np.uint8)
    return raw, at - at[0]
