"""The loan status report job: label every loan at a date and store the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.loans import DEFAULT_AS_OF, repayment_status_report
from lendwise.session import shared_dir
from lendwise.sources import LendingTables, write_stamped


def run_loan_status_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           out_dir: str | None = None) -> tuple[str, DataFrame]:
    """Compute the report, write it under ``out_dir/as_of=<date>/`` and return (path, rows).

    ``out_dir`` defaults to ``loan_status_report`` in the shared folder.
    Each run writes a new folder; earlier reports are kept.
    """
    t = LendingTables(spark, data_dir)
    report = repayment_status_report(t.loans, t.repayments, as_of)
    base = out_dir or f"{shared_dir(spark)}/loan_status_report"
    path = write_stamped(report, base, "as_of", as_of)
    return path, spark.read.parquet(path)


def loan_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored loan status report at the default date, read back from its table."""
    return run_loan_status_report(spark, data_dir)[1]
