"""The loan ledger: one row per loan with its repayment totals.

Repayments are aggregated per loan before they meet the loans, so the
join sees one row per loan on each side instead of one per instalment.
The aggregate is partial on the map side, which keeps a loan with very
many instalments from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import end_date


def distinct_loans(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Loans with exact repeated rows counted once.

    Every remaining row is a loan, so one ``loan_id`` can still appear on
    several rows when its amount or borrower differs. Rows are hashed by
    ``loan_id`` first: that partitioning satisfies the de-duplication and is
    reused by the joins on ``loan_id`` that follow, saving one shuffle. Adaptive
    execution keeps a given number of ``partitions``, for work that takes long
    on small rows.
    """
    keyed = loans.repartition(partitions, "loan_id") if partitions else loans.repartition("loan_id")
    return keyed.dropDuplicates()


def repayment_totals(repayments: DataFrame) -> DataFrame:
    """Per ``loan_id``: instalment count, total paid and latest date."""
    return (repayments
            .where(F.col("loan_id").isNotNull())
            .groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("n_pay"),
                 F.sum("amount").alias("paid"),
                 F.max("repayment_date").alias("last_paid")))


def pairs_per_user(transactions: DataFrame, loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """(user_id, _pairs): how many pairs an account's transactions and instalments form, at most, to plan work on them.

    Repeated rows are counted as they come, which spares sorting them out.
    """
    moved = transactions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_moved"))
    paid = (repayments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_paid")).join(loans.select("loan_id", "user_id"), "loan_id")
            .groupBy("user_id").agg(F.sum("_paid").alias("_paid")))
    return moved.join(paid, "user_id").select("user_id", (F.col("_moved") * F.col("_paid")).alias("_pairs"))


def loan_ledger(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Distinct loans with ``n_pay``, ``paid``, ``paid0``, ``last_paid`` and ``end_date``.

    ``paid`` is NULL when the loan has no instalment (or only NULL amounts);
    ``paid0`` replaces that NULL with 0. ``n_pay`` counts instalments.
    """
    totals = repayment_totals(repayments)
    return (distinct_loans(loans)
            .join(totals, "loan_id", "left")
            .withColumn("n_pay", F.coalesce(F.col("n_pay"), F.lit(0)).cast("bigint"))
            .withColumn("paid0", F.coalesce(F.col("paid"), F.lit(0).cast("decimal(38,2)")))
            .withColumn("end_date", end_date()))


def paying_ledger(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Ledger rows of loans with at least one instalment."""
    return loan_ledger(loans, repayments).where(F.col("n_pay") > 0)
