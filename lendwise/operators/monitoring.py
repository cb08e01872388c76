"""What accounts did while they owed money, and where they stood when they asked for help.

Both look up the state of an account at the time of an event. The busiest account holds a large share of all
transactions, so its lookups are split by period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import as_date, as_timestamp, ci_equals, days_between, end_date
from lendwise.operators.activity import MONEY_SUM, distinct_transactions, with_busy
from lendwise.operators.expand import tasks_for
from lendwise.operators.ledger import distinct_loans
from lendwise.operators.support import opened_tickets

DEFAULT_NOW = "2025-05-01 00:00:00"


def paid_periods(repayments: DataFrame) -> DataFrame:
    """What each loan had repaid from one day with repayments to the next: (loan_id, _from, _until, _paid).

    The first period has no ``_from`` and nothing paid, the last one no ``_until``, a day that is no longer part of it.
    """
    daily = (repayments.where(F.col("loan_id").isNotNull() & F.col("amount").isNotNull() & F.col("repayment_date").isNotNull())
             .groupBy("loan_id", F.col("repayment_date").alias("_from")).agg(F.sum("amount").alias("_day")))
    days = Window.partitionBy("loan_id").orderBy("_from")
    daily = daily.select("loan_id", "_from", F.lead("_from").over(days).alias("_until"), F.sum("_day").over(days).cast(MONEY_SUM).alias("_paid"),
                         (F.row_number().over(days) == 1).alias("_first"))
    own = F.struct("_from", "_until", "_paid")
    before = F.struct(F.lit(None).cast("date").alias("_from"), F.col("_from").alias("_until"), F.lit(0).cast(MONEY_SUM).alias("_paid"))
    return daily.select("loan_id", F.inline(F.when(F.col("_first"), F.array(before, own)).otherwise(F.array(own))))


def overdue_periods(loans: DataFrame, repayments: DataFrame, last_day) -> DataFrame:
    """When each loan was overdue, up to ``last_day``, and what it then owed: (user_id, loan_id, end_date, _start, _stop, amount_owed).

    Both days belong to the period. A loan is overdue after its end date while it has repaid nothing or less than its amount.
    """
    last = as_date(last_day)
    ended = distinct_loans(loans).select("user_id", "loan_id", "amount", end_date().alias("end_date")).where(
        F.col("user_id").isNotNull() & (F.col("end_date") < last))
    paid = F.coalesce("_paid", F.lit(0)).cast(MONEY_SUM)
    start = F.greatest(F.date_add("end_date", 1), F.col("_from"))
    stop = F.least(last, F.date_sub("_until", 1))  # neither looks at a missing day
    return (ended.join(paid_periods(repayments), "loan_id", "left")
            .select("user_id", "loan_id", "end_date", start.alias("_start"), stop.alias("_stop"), "amount", paid.alias("_paid"))
            .where((F.col("_start") <= F.col("_stop")) & ((F.col("_paid") == 0) | (F.col("_paid") < F.col("amount"))))
            .select("user_id", "loan_id", "end_date", "_start", "_stop", (F.col("amount") - F.col("_paid")).cast(MONEY_SUM).alias("amount_owed")))


def transactions_while_overdue(users: DataFrame, loans: DataFrame, repayments: DataFrame, transactions: DataFrame,
                               now: str = DEFAULT_NOW) -> DataFrame:
    """Transactions of known accounts up to ``now``, once for each of the account's loans that was overdue that day.

    Overdue periods are cut at month ends and meet the transactions of the same account and month, so a busy account is
    worked on by many tasks and a transaction is compared with few periods.
    """
    overdue = overdue_periods(loans, repayments, str(now)[:10]).join(users.select("user_id"), "user_id", "left_semi")
    months = F.sequence(F.trunc("_start", "MM"), F.trunc("_stop", "MM"), F.expr("INTERVAL 1 MONTH"))
    overdue = overdue.withColumn("_month", F.explode(months))
    day = F.to_date("transaction_date")
    moved = distinct_transactions(transactions).where(F.col("user_id").isNotNull() & (F.col("transaction_date") <= as_timestamp(now)))
    return (moved.withColumn("_day", day).withColumn("_month", F.trunc("_day", "MM")).join(overdue, ["user_id", "_month"])
            .where((F.col("_day") >= F.col("_start")) & (F.col("_day") <= F.col("_stop")))
            .select("user_id", "transaction_id", "transaction_date", "transaction_type", "amount", "loan_id",
                    days_between("_day", "end_date").alias("days_overdue"), "amount_owed"))


def balance_at_ticket(users: DataFrame, transactions: DataFrame, tickets: DataFrame, as_of: str = DEFAULT_NOW) -> DataFrame:
    """Each ticket with the account's balance and latest movement at the moment it was opened.

    ``account_balance`` holds at ``as_of``; credits and debits after the ticket are undone. Tickets are sorted in
    among the movements of the same account, or of the same account and day if the account is busy. What a busy
    account moved on other days is taken from daily totals, so no task must hold more than one day of it. All
    movements are dealt once, and repeated rows are dropped there. Both columns are NULL for unknown accounts and
    undated tickets.
    """
    opened = opened_tickets(tickets)
    credit, debit = ci_equals("transaction_type", "credit"), ci_equals("transaction_type", "debit")
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    movements = transactions.where(F.col("user_id").isNotNull() & (credit | debit) & (F.col("transaction_date") < as_timestamp(as_of)))
    # Tickets join the movements as rows without a type, with their own ids and times.
    asked = opened.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", F.col("created_at").alias("transaction_date"), F.col("ticket_id").alias("transaction_id"))
    is_ticket = F.col("transaction_type").isNull()
    both = movements.unionByName(asked, allowMissingColumns=True)
    moved = F.when(credit, amount).when(debit, -amount).otherwise(0).cast("decimal(18,2)")
    events = (distinct_transactions(with_busy(both, both).withColumn("_day", F.when(F.col("_busy"), F.to_date("transaction_date"))).drop("_busy")
                                    .repartition(tasks_for(transactions.sparkSession, None), "user_id", "_day"))
              .select("user_id", "_day", F.col("transaction_date").alias("_at"), F.when(is_ticket, F.col("transaction_id")).alias("ticket_id"),
                      moved.alias("_moved"), F.when(~is_ticket & F.col("transaction_id").isNotNull(),
                                                    F.struct("transaction_date", "transaction_id")).alias("_txn")))
    dealt = Window.partitionBy("user_id", "_day").orderBy("_at")
    so_far = dealt.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = dealt.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    today = events.select("user_id", "_day", "ticket_id", (F.sum("_moved").over(whole) - F.sum("_moved").over(so_far)).alias("_moved_after"),
                          F.max("_txn").over(so_far).alias("_last_today")).where(F.col("ticket_id").isNotNull())
    days = Window.partitionBy("user_id").orderBy("_day")
    earlier, later = days.rowsBetween(Window.unboundedPreceding, -1), days.rowsBetween(1, Window.unboundedFollowing)
    totals = events.where(F.col("_day").isNotNull()).groupBy("user_id", "_day").agg(F.sum("_moved").alias("_sum"), F.max("_txn").alias("_max")).select(
        "user_id", "_day", F.sum("_sum").over(later).alias("_moved_later"), F.max("_max").over(earlier).alias("_last_before"))
    last = F.coalesce("_last_today", "_last_before")
    undone = F.col("_moved_after") + F.coalesce("_moved_later", F.lit(0))
    found = today.join(totals, ["user_id", "_day"], "left").join(users.select("user_id", "account_balance"), "user_id").select(
        "ticket_id", (F.col("account_balance") - undone).cast(MONEY_SUM).alias("balance"),
        last["transaction_id"].alias("last_transaction_id"), last["transaction_date"].alias("last_transaction_date"))
    return opened.join(found, "ticket_id", "left").select(
        "ticket_id", "user_id", "created_at", "balance", "last_transaction_id", "last_transaction_date")
