"""Which repayment paid which scheduled instalment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import days_between
from lendwise.operators.loans import MONEY_SUM


def instalment_settlement(instalments: DataFrame, repayments: DataFrame) -> DataFrame:
    """Every part of an instalment with the repayment that paid it, and what stays unpaid or unused.

    A loan's repayments pay its instalments one after the other, each in full. Put end to end, the instalments and
    the repayments of a loan are two divisions of the same line of money. Every stretch between two borders belongs
    to the instalment and to the repayment that end next, so both are found by looking ahead along one sorted
    list of borders, without pairing instalments with repayments. A loan's rows are shuffled once.
    """
    zero = F.lit(0)
    none = F.lit(None)
    due = instalments.select(
        "loan_id", F.lit(True).alias("_due"), F.col("due_date").alias("_day"), F.col("instalment_number").cast("long").alias("_order"),
        (F.coalesce("principal_due", zero) + F.coalesce("interest_due", zero)).cast(MONEY_SUM).alias("_money"),
        F.struct("instalment_number", "due_date").alias("_instalment"), none.cast("struct<repayment_id:long,repayment_date:date>").alias("_repayment"))
    paid = repayments.where(F.col("loan_id").isNotNull()).select(
        "loan_id", F.lit(False).alias("_due"), F.col("repayment_date").alias("_day"), F.col("repayment_id").alias("_order"),
        F.col("amount").cast(MONEY_SUM).alias("_money"),
        none.cast("struct<instalment_number:int,due_date:date>").alias("_instalment"), F.struct("repayment_id", "repayment_date").alias("_repayment"))
    in_turn = Window.partitionBy("loan_id", "_due").orderBy(F.col("_day").asc_nulls_last(), "_order")
    from_the_end = Window.partitionBy("loan_id").orderBy(F.col("_border").desc())
    borders = due.unionByName(paid).where("_money > 0").repartition("loan_id").withColumn(
        "_border", F.sum("_money").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_SUM))
    ahead = from_the_end.rowsBetween(Window.unboundedPreceding, 0)
    stretches = borders.select(
        "loan_id", F.last("_instalment", ignorenulls=True).over(ahead).alias("_i"), F.last("_repayment", ignorenulls=True).over(ahead).alias("_r"),
        (F.col("_border") - F.coalesce(F.lead("_border").over(from_the_end), zero)).cast(MONEY_SUM).alias("amount"))
    return stretches.where("amount > 0").select(
        "loan_id", "_i.instalment_number", "_r.repayment_id", "_i.due_date", "_r.repayment_date", "amount",
        days_between("_r.repayment_date", "_i.due_date").alias("days_late"))
