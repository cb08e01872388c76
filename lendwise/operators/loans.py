"""Loan balances and status.

Every report starts from the ledger (one row per distinct loans row with
its repayment totals), then filters, labels or joins borrower names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import as_date, days_between, double_ratio, full_name, repayment_status
from lendwise.operators.expand import replicate_rows
from lendwise.operators.ledger import distinct_loans, loan_ledger, paying_ledger

DEFAULT_AS_OF = dt.date(2025, 5, 1)
MONEY_SUM = "decimal(38,2)"


def _names(users: DataFrame) -> DataFrame:
    return users.select("user_id", "first_name", "last_name")


def repayment_status_report(loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every loan labelled Overdue, Unpaid, Repaid or Partially Paid at ``as_of``.

    Uses the total repaid with 0 for a loan without instalments. A loan
    ending on ``as_of`` is not yet overdue.
    """
    led = loan_ledger(loans, repayments)
    return led.select(
        "user_id", "loan_id", F.col("amount").alias("loan_amount"), "start_date", "term_months", "end_date",
        F.col("paid0").cast(MONEY_SUM).alias("total_repayments"),
        repayment_status("paid0", "amount", "end_date", as_date(as_of)).alias("repayment_status"))


def repayment_status_basic(loans: DataFrame, repayments: DataFrame, corrected: bool = False) -> DataFrame:
    """Every loan labelled Unpaid, Repaid or Partially Paid, with no date rule.

    The literal form keeps a NULL total for a loan without instalments, so
    such a loan fails both tests and lands in Partially Paid. Use
    ``corrected=True`` in a real report: it treats those loans as having
    repaid 0, which makes them Unpaid.
    """
    led = loan_ledger(loans, repayments)
    total = F.col("paid0") if corrected else F.col("paid")
    status = (F.when(total == 0, F.lit("Unpaid"))
               .when(total >= F.col("amount"), F.lit("Repaid"))
               .otherwise(F.lit("Partially Paid")))
    return led.select(
        "user_id", "loan_id", F.col("amount").alias("loan_amount"), "start_date", "term_months", "end_date",
        total.cast(MONEY_SUM).alias("total_repayments"), status.alias("repayment_status"))


def loan_balances(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Paying loans with total repaid, remaining principal and repaid share."""
    led = paying_ledger(loans, repayments)
    paid = F.col("paid").cast(MONEY_SUM)
    return led.select(
        "user_id", "loan_id", F.col("amount").alias("loan_amount"), paid.alias("repayment"),
        (F.col("amount") - paid).cast(MONEY_SUM).alias("remaining_balance"),
        double_ratio(paid, "amount").alias("repayment_ratio"))


def overpaid_loans(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Loans repaid to at least their principal; exact payoffs included."""
    led = paying_ledger(loans, repayments).where(F.col("paid") >= F.col("amount"))
    paid = F.col("paid").cast(MONEY_SUM)
    return led.select("user_id", "loan_id", F.col("amount").alias("loan_amount"), paid.alias("repayment"),
                      (paid - F.col("amount")).cast(MONEY_SUM).alias("overpaid_amount"))


def days_to_repay(users: DataFrame, loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Days from each paying loan's start to its latest instalment, with the borrower's name.

    Settled and unsettled loans alike; negative when the latest instalment
    precedes the start.
    """
    led = paying_ledger(loans, repayments)
    return (led.join(_names(users), "user_id", "inner")
               .select("loan_id", "user_id", "first_name", "last_name",
                       F.col("paid").cast(MONEY_SUM).alias("total_repayment"),
                       F.col("amount").alias("loan_amount"),
                       days_between("last_paid", "start_date").alias("days_to_repay")))


def matured_loans(users: DataFrame, loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF,
                  corrected: bool = False) -> DataFrame:
    """Loans of known users whose term ended on or before ``as_of``.

    The literal form lists each loan once per instalment (once if it has
    none) and reports ``end_date - as_of``, which is never positive. A real
    report should use ``corrected=True``: one row per loan and the days
    elapsed since the end, ``as_of - end_date``.
    """
    day = as_date(as_of)
    led = loan_ledger(loans, repayments).where(F.col("end_date") <= day)
    led = led.join(_names(users), "user_id", "inner")
    if corrected:
        past_due = days_between(day, "end_date")
    else:
        past_due = days_between("end_date", day)
        led = replicate_rows(led.withColumn("_copies", F.greatest(F.col("n_pay"), F.lit(1))), "_copies")
    return led.select("first_name", "last_name", "user_id", "loan_id", "start_date", "end_date",
                      past_due.alias("days_past_due"))


def loan_summary(users: DataFrame, loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every loan of a known user with repaid amount, ratio, difference and a Repaid/Overdue/Active label.

    A NULL principal counts as 0 (and its ratio is then NULL).
    """
    day = as_date(as_of)
    led = loan_ledger(loans, repayments).join(_names(users), "user_id", "inner")
    principal = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    paid = F.col("paid0").cast(MONEY_SUM)
    status = (F.when(paid >= principal, F.lit("Repaid"))
               .when(F.col("end_date") < day, F.lit("Overdue"))
               .otherwise(F.lit("Active")))
    return led.select(
        full_name().alias("full_name"), "loan_id", "start_date", "end_date",
        principal.alias("loan_amount"), paid.alias("total_repaid"),
        double_ratio(paid, principal).alias("repayment_ratio"),
        (paid - principal).cast(MONEY_SUM).alias("repayment_difference"),
        days_between("end_date", day).alias("days_to_due"),
        status.alias("loan_status"))


def matured_loan_settlement(loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paying loans whose term ended by ``as_of``: Overpayment, Underpayment or Fully_paid."""
    led = paying_ledger(loans, repayments).where(F.col("end_date") <= as_date(as_of))
    paid = F.col("paid").cast(MONEY_SUM)
    status = (F.when(paid > F.col("amount"), F.lit("Overpayment"))
               .when(paid < F.col("amount"), F.lit("Underpayment"))
               .otherwise(F.lit("Fully_paid")))
    return led.select("loan_id", F.col("amount").alias("loan_amount"), paid.alias("total_repayment"),
                      "user_id", "start_date", "end_date",
                      (F.col("amount") - paid).cast(MONEY_SUM).alias("amount_difference"),
                      status.alias("status"))


def repayment_performance(users: DataFrame, loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Paying loans of known users: repaid minus principal, labelled Overpaid, Negative or Fully Paid."""
    led = paying_ledger(loans, repayments).join(_names(users), "user_id", "inner")
    balance = (F.col("paid") - F.col("amount")).cast(MONEY_SUM)
    status = (F.when(balance > 0, F.lit("Overpaid"))
               .when(balance < 0, F.lit("Negative"))
               .otherwise(F.lit("Fully Paid")))
    return led.select("user_id", "first_name", "last_name", "loan_id", F.col("amount").alias("loan_amount"),
                      F.col("paid").cast(MONEY_SUM).alias("total_repayments"),
                      balance.alias("loan_balance"), status.alias("repayment_status"))


def repeat_borrower_payoffs(users: DataFrame, loans: DataFrame, repayments: DataFrame,
                            min_loans: int = 2) -> DataFrame:
    """Paid-off loans of known users who hold at least ``min_loans`` loans of any status."""
    repeaters = (distinct_loans(loans).where(F.col("user_id").isNotNull())
                 .groupBy("user_id").count().where(F.col("count") >= min_loans).select("user_id"))
    led = (paying_ledger(loans, repayments)
           .where(F.col("paid") >= F.col("amount"))
           .join(repeaters, "user_id", "left_semi")
           .join(_names(users), "user_id", "inner"))
    balance = (F.col("paid") - F.col("amount")).cast(MONEY_SUM)
    status = F.when(balance > 0, F.lit("Overpaid")).otherwise(F.lit("Fully Paid"))
    return led.select("user_id", "first_name", "last_name", "loan_id", "start_date", "end_date",
                      F.col("amount").alias("loan_amount"),
                      F.col("paid").cast(MONEY_SUM).alias("total_repayments"),
                      balance.alias("loan_balance"), status.alias("repayment_status"))
