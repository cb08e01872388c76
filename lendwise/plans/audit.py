"""The lending audit job: run the data-quality checks, keep the failing rows, count them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.quality import DEFAULT_NOW, audit_flags, duplicate_keys
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables, write_stamped
from lendwise.sources.tables import table_path

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failing", T.LongType()),
])

# Row-level checks per table, in report order, then key-level checks.
ROW_CHECKS = {
    "account_transactions": ["null_user_id", "null_amount", "nonpositive_amount", "orphan_user", "future_dated"],
    "loans": ["null_user_id", "null_amount", "nonpositive_amount", "orphan_user"],
    "support_tickets": ["blank_issue"],
}
KEY_CHECKS = {
    "account_transactions": {"repeated_id": "transaction_id"},
    "loans": {"repeated_id": "loan_id"},
    "support_tickets": {"repeated_id": "ticket_id", "repeat_user": "user_id"},
}


def run_lending_audit(spark: SparkSession, users: DataFrame, inputs: dict[str, DataFrame], base: str,
                      now: dt.datetime = DEFAULT_NOW) -> tuple[str, str]:
    """Write failing rows and keys of every check under a new run folder, then the summary.

    Returns (run folder, summary path). Each table is scanned once to write
    its failing rows with one flag column per check; the counts are then
    taken from those (few) written rows. Repeated keys are written per
    check. The summary is stamped with ``now``.
    """
    run = f"{base}/runs/{tables.new_version()}"
    counts: list[tuple[str, str, int]] = []
    for name, df in inputs.items():
        checks = ROW_CHECKS[name]
        flagged = audit_flags(df, users if name != "support_tickets" else None, "", now=now,
                              amount=name != "support_tickets",
                              dated="transaction_date" if name == "account_transactions" else None,
                              blank="issue" if name == "support_tickets" else None)
        flags = [f"chk_{c}" for c in checks]
        failing_rows = flagged.select(*df.columns, *flags).where(F.greatest(*[F.col(f) for f in flags])
                                                                 if len(flags) > 1 else F.col(flags[0]))
        rows_path = f"{run}/{name}/failing_rows"
        failing_rows.write.mode("errorifexists").parquet(rows_path)
        written = spark.read.parquet(rows_path)
        got = written.agg(*[F.count(F.when(F.col(f), 1)).alias(f) for f in flags]).first()
        counts.append((name, "total_rows", df.count()))
        counts.extend((name, c, int(got[f"chk_{c}"])) for c in checks)
        for check, key in KEY_CHECKS[name].items():
            keys_path = f"{run}/{name}/{check}"
            duplicate_keys(df, [key]).write.mode("errorifexists").parquet(keys_path)
            counts.append((name, check, spark.read.parquet(keys_path).count()))
    summary = spark.createDataFrame(counts, SUMMARY_SCHEMA)
    path = write_stamped(summary, f"{base}/summary", "now", now.strftime("%Y-%m-%dT%H%M%S"))
    return run, path


def lending_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of every check over the tables under ``data_dir``, read back from the summary."""
    t = LendingTables(spark, data_dir)
    inputs = {"account_transactions": t.account_transactions, "loans": t.loans, "support_tickets": t.support_tickets}
    base = f"{shared_dir(spark)}/lending_audit/{tables.fingerprint(data_dir)}"
    _, path = run_lending_audit(spark, t.users, inputs, base)
    return spark.read.parquet(path)
