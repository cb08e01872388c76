"""Keeping the stored loan status report up to date with new repayment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions import as_date, repayment_status
from lendwise.operators.feed import merge_feed_rows, valid_feed_rows
from lendwise.operators.loans import MONEY_SUM, repayment_status_report
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables

DEFAULT_AS_OF = "2025-06-01"
CHANGES = ["user_id", "loan_id", "loan_amount", "start_date", "term_months", "repaid_before", "repaid_after", "status_before", "status_after"]


def _paths(spark: SparkSession, base: str, kind: str) -> list[str]:
    return [c["path"] for c in tables.commits(spark, base) if c["kind"] == kind]


def start_report(spark: SparkSession, loans: DataFrame, repayments: DataFrame, base: str, as_of=DEFAULT_AS_OF) -> None:
    """Store the report at ``as_of``, with the totals behind it, as the one that later files bring up to date."""
    version = tables.new_version()
    path = f"{base}/report/{version}"
    report = repayment_status_report(loans, repayments, as_of)
    report.withColumn("_version", F.lit(0)).write.mode("errorifexists").parquet(path)
    tables.commit(spark, base, version, {"report": path})


def stored_report(spark: SparkSession, base: str) -> DataFrame:
    """The report as it stands: each loan's newest rows."""
    parts = spark.read.parquet(*_paths(spark, base, "report"))
    newest = parts.where("_version > 0").groupBy("loan_id").agg(F.max("_version").alias("_newest"))
    return parts.join(newest, "loan_id", "left").where(F.col("_version") == F.coalesce("_newest", F.lit(0))).drop("_version", "_newest")


def refresh_report(spark: SparkSession, repayments: DataFrame, feed_rows: DataFrame, base: str, as_of=DEFAULT_AS_OF) -> DataFrame | None:
    """Take in the files not taken in before; return the loans whose total changed, or None if there was no new file.

    A repayment in a new file moves money: its old value is taken off one loan and its new value put on another or the
    same. These differences, summed per loan, are added to the stored totals. Repayments that no file names are looked
    at only to find the named ones, and loans whose total stays the same are not written again.
    """
    seen = _paths(spark, base, "files")
    pending = feed_rows.join(spark.read.parquet(*seen), "file_name", "left_anti") if seen else feed_rows
    files = pending.select("file_name").distinct()
    if files.isEmpty():
        return None
    version = tables.new_version()
    entries = {kind: f"{base}/{kind}/{version}" for kind in ("rows", "files", "changes", "report")}
    earlier = _paths(spark, base, "rows")
    pending.write.mode("errorifexists").parquet(entries["rows"])
    files.write.mode("errorifexists").parquet(entries["files"])
    new = spark.read.parquet(entries["rows"])
    touched = new.select("repayment_id").distinct()
    named = repayments.join(touched, "repayment_id", "left_semi")
    old = spark.read.parquet(*earlier).join(touched, "repayment_id", "left_semi") if earlier else new.limit(0)
    before, after = merge_feed_rows(named, old), merge_feed_rows(named, old.unionByName(new))
    moved = before.select("loan_id", (-F.col("amount")).alias("_moved")).unionByName(after.select("loan_id", F.col("amount").alias("_moved")))
    moved = moved.groupBy("loan_id").agg(F.sum("_moved").cast(MONEY_SUM).alias("_moved")).where("_moved <> 0")

    total = (F.col("total_repayments") + F.col("_moved")).cast(MONEY_SUM)
    changes = stored_report(spark, base).join(moved, "loan_id").select(
        "user_id", "loan_id", "loan_amount", "start_date", "term_months", "end_date", F.col("total_repayments").alias("repaid_before"),
        total.alias("repaid_after"), F.col("repayment_status").alias("status_before"),
        repayment_status(total, "loan_amount", "end_date", as_date(as_of)).alias("status_after"))
    changes.write.mode("errorifexists").parquet(entries["changes"])
    changes = spark.read.parquet(entries["changes"])
    (changes.select("user_id", "loan_id", "loan_amount", "start_date", "term_months", "end_date", F.col("repaid_after").alias("total_repayments"),
                    F.col("status_after").alias("repayment_status"), F.lit(len(earlier) + 1).alias("_version"))
     .write.mode("errorifexists").parquet(entries["report"]))
    tables.commit(spark, base, version, entries)
    return changes.select(*CHANGES)


def refresh_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose repaid total changes as the repayment files under ``data_dir`` are taken in."""
    t = LendingTables(spark, data_dir)
    base = f"{shared_dir(spark)}/refresh_loan_status/{tables.new_version()}"
    start_report(spark, t.loans, t.repayments, base)
    changes = refresh_report(spark, t.repayments, valid_feed_rows(t.repayment_feed), base)
    if changes is None:
        report = stored_report(spark, base)
        same = [F.col("total_repayments").alias(c) for c in CHANGES[5:7]] + [F.col("repayment_status").alias(c) for c in CHANGES[7:]]
        changes = report.limit(0).select(*CHANGES[:5], *same)
    return changes
