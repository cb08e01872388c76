"""Transactions, activation and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import (as_date, as_timestamp, ci_equals, day_label, days_between, double_ratio, full_name, month_label,
                                months_before_midnight, rounded_mean)
from lendwise.operators.expand import replicate_rows, tasks_for
from lendwise.operators.ledger import distinct_loans, pairs_per_user
from lendwise.operators.ranking import with_rank
from lendwise.operators.sequence import first_rows, with_previous

DEFAULT_AS_OF = dt.date(2025, 5, 1)
MONEY_SUM = "decimal(38,2)"
#: An account with more rows than this is busy: its rows are dealt to many tasks.
BUSY = 10_000
#: So many accounts are busy at most, those with the most rows, so the list stays small for tables of any size.
MOST_BUSY = 10_000


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with exact repeated rows counted once."""
    return transactions.dropDuplicates()


def with_busy(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df`` with the column ``_busy``: TRUE for accounts with so many of ``rows`` that one task should not hold them all, else NULL."""
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_count")).where(F.col("_count") > BUSY)
    busy = counts.orderBy(F.desc("_count"), "user_id").limit(MOST_BUSY).select("user_id", F.lit(True).alias("_busy"))
    return df.join(F.broadcast(busy), "user_id", "left")


def user_spend(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sum and count of every kind of transaction for known users who have any.

    The name is written with two spaces, as the original report does.
    """
    per_user = (distinct_transactions(transactions).where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.sum("amount").cast(MONEY_SUM).alias("total_spent"),
                     F.count(F.lit(1)).alias("transaction_count")))
    return (per_user.join(users.select("user_id", "first_name", "last_name"), "user_id")
            .select("user_id", full_name(sep="  ").alias("full_name"), "total_spent", "transaction_count"))


def monthly_transaction_counts(transactions: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Transactions per ``yyyy-MM`` from midnight ``months`` months before ``as_of`` on.

    There is no upper bound, so future-dated rows count; the filter is a
    plain range on the stored timestamp and reaches the Parquet scan.
    """
    recent = distinct_transactions(transactions).where(
        F.col("transaction_date") >= months_before_midnight(as_of, months))
    return (recent.groupBy(month_label("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_transactions")))


def same_day_transactions(transactions: DataFrame, min_count: int = 2) -> DataFrame:
    """User-days with at least ``min_count`` transactions (a NULL user forms its own group)."""
    return (distinct_transactions(transactions)
            .groupBy("user_id", day_label("transaction_date").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("txn_count"))
            .where(F.col("txn_count") >= min_count))


def activation_delay(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """For every user: day of the first transaction and days since registration."""
    first = (transactions.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.min("transaction_date").alias("_first")))
    return (users.select("user_id", "registration_date").join(first, "user_id", "left")
            .select("user_id", "registration_date", F.to_date("_first").alias("first_transaction_date"),
                    days_between(F.to_date("_first"), "registration_date").alias("days_until_first_tx")))


def _month_start(as_of, months_ago: int) -> dt.date:
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    index = d.year * 12 + (d.month - 1) - months_ago
    return dt.date(index // 12, index % 12 + 1, 1)


def monthly_activity_rank(transactions: DataFrame, as_of=DEFAULT_AS_OF, months_ago: int = 2) -> DataFrame:
    """Users ranked by transaction count in the calendar month ``months_ago`` before ``as_of``.

    Ties share a rank and leave gaps. The month is selected with a
    half-open timestamp range so the filter reaches the Parquet scan.
    """
    start = _month_start(as_of, months_ago)
    end = _month_start(start, -1)
    in_month = distinct_transactions(transactions).where(
        (F.col("transaction_date") >= as_timestamp(dt.datetime.combine(start, dt.time())))
        & (F.col("transaction_date") < as_timestamp(dt.datetime.combine(end, dt.time()))))
    counts = in_month.groupBy("user_id").agg(F.count(F.lit(1)).alias("transaction_count"))
    ranked = with_rank(counts, "transaction_count", "rank_users", descending=True, dense=False, bounded=True)
    return ranked.select("user_id", "transaction_count", F.lit(start.strftime("%Y-%m")).alias("month"),
                         "rank_users")


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def cohort_months(transactions: DataFrame) -> DataFrame:
    """Per user and month with transactions: the first and last of them, and the user's very first (``_cohort``).

    Transactions are reduced before the window, which sees one row for each month of a user.
    """
    months = (transactions.where(F.col("user_id").isNotNull()).groupBy("user_id", month_label("transaction_date").alias("activity_month"))
              .agg(F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last")))
    return (months.withColumn("_cohort", F.min("_first").over(Window.partitionBy("user_id")))
            .withColumn("cohort_month", month_label("_cohort"))
            .withColumn("_months", (_month_index(F.col("_first")) - _month_index(F.col("_cohort"))).cast("bigint")))


def cohort_retention(transactions: DataFrame, corrected: bool = False) -> DataFrame:
    """Distinct active users by first-transaction month, activity month and offset.

    The literal form measures the offset in whole months elapsed since the
    user's first transaction, so one calendar month can carry two offsets
    for one cohort: its first and last transaction tell which. A real retention
    table should use ``corrected=True``, where the offset is the calendar-month
    difference and each (cohort, activity month) pair appears once.
    """
    def elapsed(ts: str) -> Column:
        within = "dd HH:mm:ss.SSSSSS"
        return F.col("_months") - F.when(F.date_format(ts, within) < F.date_format("_cohort", within), 1).otherwise(0)

    offsets = F.array("_months") if corrected else F.array_distinct(F.array(elapsed("_first"), elapsed("_last")))
    return (cohort_months(transactions).select("cohort_month", "activity_month", F.explode(offsets).alias("month_offset"))
            .groupBy("cohort_month", "activity_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))


def high_balance_users(users: DataFrame, factor: int = 2) -> DataFrame:
    """Users whose balance is strictly above ``factor`` times the mean balance.

    The mean is exact: ``balance > factor * sum / n`` is tested as
    ``balance * n > factor * sum`` in decimals, with no rounding.
    """
    # Sum and count in one scalar aggregate, bound to a column once so it runs once.
    stats = users.agg(F.struct(F.sum("account_balance").alias("s"), F.count("account_balance").alias("n"))).scalar()
    n, total = F.col("_stats.n"), F.col("_stats.s")
    return (users.withColumn("_stats", stats)
            .where((n > 0) & (F.col("account_balance") * n > F.lit(factor) * total))
            .drop("_stats"))


def _recent_sides(transactions: DataFrame, loans: DataFrame, repayments: DataFrame, as_of, months: int):
    cutoff = months_before_midnight(as_of, months)
    txns = distinct_transactions(transactions).where(
        F.col("user_id").isNotNull() & (F.col("transaction_date") >= cutoff))
    reps = repayments.where(F.col("repayment_date") >= F.to_date(cutoff))
    owned = reps.join(distinct_loans(loans).where(F.col("user_id").isNotNull()).select("loan_id", "user_id"),
                      "loan_id")
    return txns, owned


def recent_activity_pairs(transactions: DataFrame, loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF,
                          months: int = 3, corrected: bool = False) -> DataFrame:
    """Literal report: every pairing of a user's recent transactions and recent instalments.

    Both sides are counted per (user, day) first and only the day grids
    are joined, then each grid cell is expanded to its number of pairs;
    the full product is never shuffled. The number of pairs can grow with
    the square of the tables, so as many tasks write them as it takes. ``corrected=True`` returns what the
    report promises instead, the users having both (see
    :func:`recent_active_users`).
    """
    if corrected:
        return recent_active_users(transactions, loans, repayments, as_of, months)
    txns, owned = _recent_sides(transactions, loans, repayments, as_of, months)
    tdays = txns.groupBy("user_id", day_label("transaction_date").alias("transaction_day")).agg(
        F.count(F.lit(1)).alias("_nt"))
    rdays = owned.groupBy("user_id", day_label("repayment_date").alias("repayment_day")).agg(
        F.count(F.lit(1)).alias("_nr"))
    grid = tdays.join(rdays, "user_id").withColumn("_n", F.col("_nt") * F.col("_nr"))
    cutoff = months_before_midnight(as_of, months)
    pairs = pairs_per_user(transactions.where(F.col("transaction_date") >= cutoff), loans,
                           repayments.where(F.col("repayment_date") >= F.to_date(cutoff))).agg(F.sum("_pairs")).first()[0]
    return replicate_rows(grid.select("user_id", "transaction_day", "repayment_day", "_n"), "_n",
                          tasks=tasks_for(transactions.sparkSession, pairs))


def recent_active_users(transactions: DataFrame, loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF,
                        months: int = 3) -> DataFrame:
    """Users with both a recent transaction and a recent instalment on one of their loans."""
    txns, owned = _recent_sides(transactions, loans, repayments, as_of, months)
    return owned.select("user_id").distinct().join(txns.select("user_id").distinct(), "user_id", "left_semi")


def avg_transaction_rank(transactions: DataFrame) -> DataFrame:
    """Mean amount per user rounded half up to cents, dense-ranked from highest.

    NULL means (users without amounts) rank together after all others.
    """
    means = (distinct_transactions(transactions).groupBy("user_id")
             .agg(F.sum("amount").alias("_s"), F.count("amount").alias("_n"))
             .select("user_id", rounded_mean("_s", "_n", 2).alias("avg_transaction")))
    return with_rank(means, "avg_transaction", "user_rank", descending=True, dense=True).select(
        "user_id", "avg_transaction", "user_rank")


def credit_debit_imbalance(transactions: DataFrame) -> DataFrame:
    """Per user: credits, debits and the absolute gap; other types add 0."""
    zero = F.lit(0).cast("decimal(18,2)")
    amount = F.coalesce(F.col("amount"), zero)
    grouped = distinct_transactions(transactions).groupBy("user_id").agg(
        F.sum(F.when(ci_equals("transaction_type", "credit"), amount).otherwise(zero)).cast(MONEY_SUM)
         .alias("total_credit"),
        F.sum(F.when(ci_equals("transaction_type", "debit"), amount).otherwise(zero)).cast(MONEY_SUM)
         .alias("total_debit"))
    return grouped.withColumn("difference", F.abs(F.col("total_credit") - F.col("total_debit")).cast(MONEY_SUM))


def transaction_rollup(transactions: DataFrame, corrected: bool = False) -> DataFrame:
    """Count and sum per (user, type), per user and overall, in one rollup.

    The literal form labels a row from NULL tests, so a genuine NULL user
    or type is mislabelled as a total. ``corrected=True`` labels each row
    by its grouping level and is the form a real report should use.
    """
    txns = distinct_transactions(transactions).withColumn("transaction_type", F.lower("transaction_type"))
    grouped = txns.rollup("user_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.grouping_id().alias("_level"))
    if corrected:
        label = (F.when(F.col("_level") == 3, F.lit("Total"))
                  .when(F.col("_level") == 1, F.lit("User subtotal"))
                  .otherwise(F.lit("Detailed")))
    else:
        label = (F.when(F.col("user_id").isNull(), F.lit("Total"))
                  .when(F.col("transaction_type").isNull(), F.lit("User subtotal"))
                  .otherwise(F.lit("Detailed")))
    return grouped.select("user_id", "transaction_type", "txn_count", "total_amount", label.alias("group_level"))


def early_activators(users: DataFrame, transactions: DataFrame, max_days: int = 7) -> DataFrame:
    """Users whose first transaction came at most ``max_days`` days after registration.

    The first transaction is the minimum of (date, id) per user, an
    aggregate that is combined before the shuffle, instead of a per-user
    window. Negative gaps pass.
    """
    firsts = first_rows(transactions.where(F.col("user_id").isNotNull()), ["user_id"],
                        [F.col("transaction_date"), F.col("transaction_id")], ["transaction_date"])
    joined = firsts.join(users.select("user_id", "last_name", "first_name", "registration_date"), "user_id")
    diff = days_between(F.to_date("transaction_date"), "registration_date")
    return (joined.withColumn("difference", diff).where(F.col("difference") <= max_days)
            .select("user_id", "last_name", "first_name", "registration_date", "transaction_date", "difference",
                    F.lit(1).cast("int").alias("row_num")))


def avg_transaction_gap(transactions: DataFrame) -> DataFrame:
    """Mean gap in whole hours between each user's consecutive transactions.

    Consecutive rows are found per (user, day) with a carry-over from the
    user's previous active day, so a very busy account is not one task.
    """
    txns = distinct_transactions(transactions)
    prev = with_previous(txns, ["user_id"], ["transaction_date", "transaction_id"], ["transaction_date"],
                         F.to_date("transaction_date"))
    gap = F.timestamp_diff("HOUR", F.col("prev_transaction_date"), F.col("transaction_date"))
    return (prev.withColumn("_gap", gap).where(F.col("_gap").isNotNull())
            .groupBy("user_id").agg(double_ratio(F.sum("_gap"), F.count("_gap")).alias("avg_time_gap")))


def apply_balance_adjustments(users: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Post deposits and withdrawals to balances, as one set-based batch.

    Deposits add and withdrawals subtract (types compared ignoring case,
    padding significant); other types change nothing. A NULL amount among
    a user's postings, or a NULL balance with postings, makes the new
    balance NULL, exactly as posting the requests one by one would. There
    is no overdraft check.
    """
    kind = F.lower(F.col("transaction_type"))
    moves = (adjustments.dropDuplicates().where(F.col("user_id").isNotNull() & kind.isin("deposit", "withdrawal"))
             .withColumn("_signed", F.when(kind == "deposit", F.col("amount")).otherwise(-F.col("amount"))))
    per_user = moves.groupBy("user_id").agg(
        F.sum("_signed").alias("_delta"), F.max(F.col("amount").isNull().cast("int")).alias("_saw_null"))
    joined = users.join(per_user, "user_id", "left")
    balance = F.col("account_balance").cast(MONEY_SUM)
    posted = (F.when(F.col("_delta").isNull() & F.col("_saw_null").isNull(), balance)
               .when(F.col("_saw_null") == 1, F.lit(None).cast(MONEY_SUM))
               .otherwise((balance + F.col("_delta")).cast(MONEY_SUM)))
    return joined.select(*[posted.alias(c) if c == "account_balance" else F.col(c) for c in users.columns])


def rapid_transactions(transactions: DataFrame, max_seconds: int = 120) -> DataFrame:
    """Transactions following the same account's previous one within ``max_seconds``.

    Rows are ordered by (date, id) within an account; a row is reported with
    its predecessor's id and the whole seconds since it. Rows without an
    account or a date are left out: they can never be within reach.
    """
    txns = distinct_transactions(transactions).where(
        F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    prev = with_previous(txns, ["user_id"], ["transaction_date", "transaction_id"],
                         ["transaction_date", "transaction_id"], F.to_date("transaction_date"))
    seconds = F.timestamp_diff("SECOND", F.col("prev_transaction_date"), F.col("transaction_date"))
    return (prev.where(F.col("prev_transaction_date").isNotNull() & (seconds < max_seconds))
            .select("user_id", "transaction_id", "transaction_date",
                    F.col("prev_transaction_id").alias("prev_transaction_id"),
                    seconds.cast("bigint").alias("seconds_since_prev")))
