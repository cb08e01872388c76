"""Posting balance adjustments to the users table, at most once per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.activity import apply_balance_adjustments
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables
from lendwise.sources.tables import table_path


def run_post_balance_adjustments(spark: SparkSession, users: DataFrame, adjustments: DataFrame, base: str) -> str:
    """Post every request accepted so far to the current ``users`` and commit the new snapshot.

    Requests whose ``adjustment_id`` was not accepted before are added to
    the stored requests, one row each, so a rerun or a restart after a stop
    never posts a request twice. Nothing is written when neither the
    requests nor ``users`` have changed since. Returns the path of the
    snapshot that is current afterwards.
    """
    accepted = [c["path"] for c in tables.commits(spark, base) if c["kind"] == "requests"]
    pending = adjustments.where(F.col("adjustment_id").isNotNull()).dropDuplicates(["adjustment_id"])
    if accepted:
        pending = pending.join(spark.read.parquet(*accepted), "adjustment_id", "left_anti")
    mark = tables.content_mark(users)
    if tables.latest(spark, base, "source") == mark and pending.isEmpty():
        return tables.latest(spark, base, "users")
    version = tables.new_version()
    requests, snapshot = f"{base}/requests/{version}", f"{base}/users/{version}"
    pending.write.mode("errorifexists").parquet(requests)
    posted = spark.read.parquet(requests, *accepted)
    apply_balance_adjustments(users, posted).write.mode("errorifexists").parquet(snapshot)
    tables.commit(spark, base, version, {"requests": requests, "users": snapshot, "source": mark})
    return snapshot


def post_balance_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with the adjustment batch under ``data_dir`` posted, as the stored snapshot."""
    t = LendingTables(spark, data_dir)
    base = f"{shared_dir(spark)}/post_balance_adjustments/{tables.fingerprint(table_path(data_dir, 'users'), table_path(data_dir, 'adjustments'))}"
    return spark.read.parquet(run_post_balance_adjustments(spark, t.users, t.adjustments, base))
