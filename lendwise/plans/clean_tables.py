"""Job that splits the raw lending tables into clean tables and quarantined rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions import as_timestamp
from lendwise.operators.quality import DEFAULT_NOW, duplicate_keys
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables


def judge_rows(rows: DataFrame, parents: dict[str, DataFrame], dated: str | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Distinct rows with a ``verdict``: the first check that fails, or ``kept``.

    The first column is the id; ``parents`` has, for each column that must refer to another table, the ids
    known there, each once. Checks in order: repeated_id (several differing rows share the id), orphan,
    bad_amount (missing, zero or negative) and future_dated (``dated`` is after ``now``).
    """
    key = rows.columns[0]
    distinct = rows.dropDuplicates()
    repeated = duplicate_keys(distinct, [key]).select(key, F.lit(True).alias("_repeated"))
    judged = distinct.join(repeated, key, "left")
    orphan = F.lit(False)
    for column, known in parents.items():
        found = known.select(F.col(column).alias(f"_known_{column}"))
        judged = judged.join(found, judged[column] == found[f"_known_{column}"], "left")
        orphan = orphan | F.col(f"_known_{column}").isNull()
    verdict = (F.when(F.col("_repeated"), "repeated_id").when(orphan, "orphan")
               .when(F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount"))
    if dated:
        verdict = verdict.when(F.col(dated) > as_timestamp(now), "future_dated")
    return judged.select(*rows.columns, verdict.otherwise("kept").alias("verdict"))


def clean_lending_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every id of loans, repayments and transactions.

    Each table is written once, in a new version, with one folder for each verdict: ``verdict=kept`` is the
    clean table with all its columns, the others hold the failing rows whole. Repayments need a kept loan.
    """
    t = LendingTables(spark, data_dir)
    base = f"{shared_dir(spark)}/clean_lending_tables/{tables.fingerprint(data_dir)}"
    version = tables.new_version()
    paths: dict[str, str] = {}

    def store(name: str, judged: DataFrame) -> DataFrame:
        paths[name] = f"{base}/{version}/{name}.parquet"
        judged.write.mode("errorifexists").partitionBy("verdict").parquet(paths[name])
        return spark.read.schema(judged.schema).parquet(paths[name])

    users = t.users.select("user_id")
    loans = store("loans", judge_rows(t.loans, {"user_id": users}))
    kept = loans.where("verdict = 'kept'").select("loan_id")
    judged = {"loans": loans, "repayments": store("repayments", judge_rows(t.repayments, {"loan_id": kept})),
              "account_transactions": store("account_transactions", judge_rows(t.account_transactions, {"user_id": users}, "transaction_date"))}
    tables.commit(spark, base, version, paths)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("record_id"), "verdict").distinct() for name, df in judged.items()])
