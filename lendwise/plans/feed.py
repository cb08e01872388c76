"""Batch jobs for daily repayment files: load each file once, then merge into repayments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.feed import QUARANTINE_COLUMNS, TYPED_COLUMNS, merge_feed_rows, parse_feed_lines
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables
from lendwise.sources.schemas import PARSED_LINE
from lendwise.sources.tables import table_path


def _committed_paths(spark: SparkSession, base: str, kind: str) -> list[str]:
    return [c["path"] for c in tables.commits(spark, base) if c["kind"] == kind]


def loaded_lines(spark: SparkSession, base: str) -> DataFrame | None:
    """All lines loaded so far, as ``parse_feed_lines`` returns them."""
    paths = _committed_paths(spark, base, "lines")
    return reduce(DataFrame.unionByName, [spark.read.schema(PARSED_LINE).parquet(path) for path in paths]) if paths else None


def loaded_rows(spark: SparkSession, base: str) -> DataFrame | None:
    """Typed repayment rows of all valid lines loaded so far."""
    lines = loaded_lines(spark, base)
    return None if lines is None else lines.where("outcome = 'valid'").select(*TYPED_COLUMNS)


def run_ingest(spark: SparkSession, feed: DataFrame, base: str) -> dict[str, str] | None:
    """Load the feed files not loaded before; commit their parsed lines and file list.

    A file is loaded as a whole: the run parses the lines of all new files
    once, writes them into a fresh folder, apart by outcome, and commits them
    together with the names of those files. A rerun, or a restart after a stop,
    finds them committed and loads nothing twice; a stopped run left only
    uncommitted folders, so nothing is lost either. Returns the committed
    entries, or None when there was nothing new.
    """
    files_paths = _committed_paths(spark, base, "files")
    new_lines = feed
    if files_paths:
        done = spark.read.parquet(*files_paths)
        new_lines = feed.join(done, "file_name", "left_anti")
    new_files = new_lines.select("file_name").distinct()
    if not new_files.limit(1).collect():
        return None
    version = tables.new_version()
    entries = {kind: f"{base}/{kind}/{version}" for kind in ("lines", "files")}
    (parse_feed_lines(new_lines).where("outcome != 'skipped'")
     .write.mode("errorifexists").partitionBy("outcome").parquet(entries["lines"]))
    new_files.write.mode("errorifexists").parquet(entries["files"])
    tables.commit(spark, base, version, entries)
    return entries


def ingest_repayment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repayment rows of every valid feed line under ``data_dir``, as loaded."""
    feed = LendingTables(spark, data_dir).repayment_feed
    base = f"{shared_dir(spark)}/repayment_feed_lines/{tables.fingerprint(table_path(data_dir, 'repayment_feed'))}"
    run_ingest(spark, feed, base)
    return loaded_rows(spark, base)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid repayment-file lines under ``data_dir`` with the first rule each one breaks."""
    return parse_feed_lines(LendingTables(spark, data_dir).repayment_feed).where(
        F.col("outcome") == "quarantined").select(*QUARANTINE_COLUMNS)


def run_merge(spark: SparkSession, repayments: DataFrame, feed_rows: DataFrame, base: str) -> str:
    """Merge the typed feed rows of every file seen so far into the current ``repayments``.

    Rows of files not seen before are added to the stored feed rows. The
    merged table is a new version, committed with those rows and their file
    list. Nothing is written when neither the files nor ``repayments`` have
    changed since. Returns the path of the current version.
    """
    merged_files = _committed_paths(spark, base, "files")
    pending = feed_rows
    if merged_files:
        pending = feed_rows.join(spark.read.parquet(*merged_files), "file_name", "left_anti")
    new_files = pending.select("file_name").distinct()
    mark = tables.content_mark(repayments)
    if tables.latest(spark, base, "repayments") == mark and new_files.isEmpty():
        return tables.latest(spark, base, "merged")
    version = tables.new_version()
    entries = {kind: f"{base}/{kind}/{version}" for kind in ("rows", "files", "merged")}
    pending.write.mode("errorifexists").parquet(entries["rows"])
    new_files.write.mode("errorifexists").parquet(entries["files"])
    seen = spark.read.parquet(entries["rows"], *_committed_paths(spark, base, "rows"))
    merge_feed_rows(repayments, seen).write.mode("errorifexists").parquet(entries["merged"])
    tables.commit(spark, base, version, entries | {"repayments": mark})
    return entries["merged"]


def merge_repayment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayments with every valid feed row under ``data_dir`` merged in, as stored."""
    t = LendingTables(spark, data_dir)
    rows = parse_feed_lines(t.repayment_feed).where(F.col("outcome") == "valid").select(*TYPED_COLUMNS)
    base = f"{shared_dir(spark)}/merge_repayment_feed/{tables.fingerprint(table_path(data_dir, 'repayments'), table_path(data_dir, 'repayment_feed'))}"
    path = run_merge(spark, t.repayments, rows, base)
    return spark.read.parquet(path).select("repayment_id", "loan_id", "amount", "repayment_date")
