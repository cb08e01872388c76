"""Writers: snapshots, stamped report tables and named views."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, source_paths: list[str] | tuple[str, ...] = ()) -> str:
    """Persist ``df`` as a new Parquet snapshot at ``path`` and return it.

    Snapshots are immutable: the target must not exist yet, and it may
    never be one of the tables the plan reads.
    """
    target = os.path.normpath(path)
    for src in source_paths:
        if os.path.normpath(src) == target:
            raise ValueError(f"refusing to write over the input table {src}")
    df.write.mode("errorifexists").parquet(path)
    return path


def new_version_path(base: str) -> str:
    """A fresh, never-used folder name under ``base``."""
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"


def write_stamped(df: DataFrame, base: str, stamp_col: str, stamp_value) -> str:
    """Write ``df`` as a new version under ``base/stamp_col=stamp_value``.

    Each run writes its own folder and never replaces an earlier one, so
    reports for other stamps, and earlier runs for the same stamp, stay.
    The returned path holds exactly this run's rows.
    """
    path = new_version_path(f"{base.rstrip('/')}/{stamp_col}={stamp_value}")
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a named, unmaterialised view and return it by name.

    The view keeps the plan, not the rows: every query of the view reads
    the tables again.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


