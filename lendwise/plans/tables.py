"""Commit log of versioned tables written by the jobs.

A job that updates a table writes a complete new version into a fresh
folder and only then appends one commit row naming that folder. Readers
take the newest committed version, so a job stopped halfway leaves an
unreferenced folder behind and never a half-applied table. The commit log
is itself a small Parquet table, so it lives in any shared file system.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("version", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
])


def fingerprint(*parts: str) -> str:
    """A short stable name for a set of input locations."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def commits(spark: SparkSession, base: str) -> list[dict]:
    """Committed entries of ``base``, oldest first (a short list: one row per commit)."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{base}/_commits").collect()
    except AnalysisException:
        return []
    return sorted((r.asDict() for r in rows), key=lambda r: (r["committed_at"], r["version"]))


def latest(spark: SparkSession, base: str, kind: str) -> str | None:
    """Path of the newest committed entry of ``kind``, or None."""
    found = [c["path"] for c in commits(spark, base) if c["kind"] == kind]
    return found[-1] if found else None


def commit(spark: SparkSession, base: str, version: str, entries: dict[str, str]) -> None:
    """Record the entries of one version; the version becomes visible atomically."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(now, version, kind, path) for kind, path in entries.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/_commits")


def content_mark(df: DataFrame) -> str:
    """A short text that changes when the rows of ``df`` do, whatever their order."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))).first()
    return f"{row[0]}:{row[1]}"


def read_or_none(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None
