"""Active users of any period from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.retention import daily_users, rolling_active_users as rolling
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables


def add_transactions(spark: SparkSession, transactions: DataFrame, base: str) -> None:
    """Summarise new transactions per day and store the summaries beside the earlier ones.

    Earlier transactions are not read again. Adding the same ones twice changes no estimate.
    """
    version = tables.new_version()
    path = f"{base}/days/{version}"
    daily_users(transactions).write.mode("errorifexists").parquet(path)
    tables.commit(spark, base, version, {"days": path})


def stored_days(spark: SparkSession, base: str) -> DataFrame:
    """All stored summaries: (day, users), with several rows for a day that was added to."""
    return spark.read.parquet(*[c["path"] for c in tables.commits(spark, base) if c["kind"] == "days"])


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the last 1, 7 and 30 days for every day, from summaries of the transactions under ``data_dir``."""
    base = f"{shared_dir(spark)}/daily_users/{tables.new_version()}"
    add_transactions(spark, LendingTables(spark, data_dir).account_transactions, base)
    return rolling(stored_days(spark, base))
