"""Monthly account statements and transactions out of line with an account's recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import as_date, ci_equals, double_ratio
from lendwise.operators.activity import MONEY_SUM, distinct_transactions, with_busy


def monthly_statements(users: DataFrame, transactions: DataFrame, last_month: str = "2025-04") -> DataFrame:
    """Opening balance, credits, debits and closing balance per account and month up to ``last_month``.

    ``account_balance`` is the balance at the end of ``last_month``; earlier balances are worked back from
    it, so a month's opening is the balance less everything moved since. An account's statements begin with
    the month of its first movement and have no gaps. Only credits and debits of known accounts move money.
    Movements are summed per account and month first, so the windows see at most one row for each month.
    """
    after = F.add_months(as_date(f"{last_month}-01"), 1)
    credit, debit = ci_equals("transaction_type", "credit"), ci_equals("transaction_type", "debit")
    zero = F.lit(0).cast(MONEY_SUM)
    moves = distinct_transactions(transactions).where(
        F.col("user_id").isNotNull() & (credit | debit) & (F.col("transaction_date") < F.to_timestamp_ntz(after.cast("string"))))
    sums = moves.groupBy("user_id", F.trunc("transaction_date", "MM").alias("_moved")).agg(
        F.coalesce(F.sum(F.when(credit, F.col("amount"))).cast(MONEY_SUM), zero).alias("credits"),
        F.coalesce(F.sum(F.when(debit, F.col("amount"))).cast(MONEY_SUM), zero).alias("debits"))
    # Each month with movements also stands for the quiet months up to the next one.
    following = F.coalesce(F.lead("_moved").over(Window.partitionBy("user_id").orderBy("_moved")), after)
    months = sums.withColumn("_next", following).select(
        "user_id", "_moved", "credits", "debits",
        F.explode(F.sequence("_moved", F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    moved = F.col("_month") == F.col("_moved")
    months = months.select("user_id", "_month", F.when(moved, F.col("credits")).otherwise(zero).alias("credits"),
                           F.when(moved, F.col("debits")).otherwise(zero).alias("debits"))
    since = F.sum(F.col("credits") - F.col("debits")).over(Window.partitionBy("user_id").orderBy(F.col("_month").desc()))
    opening = (F.col("account_balance") - F.col("_since")).cast(MONEY_SUM)
    return (months.withColumn("_since", since).join(users.select("user_id", "account_balance"), "user_id")
            .select("user_id", F.date_format("_month", "yyyy-MM").alias("month"), opening.alias("opening_balance"), "credits", "debits",
                    (opening + F.col("credits") - F.col("debits")).cast(MONEY_SUM).alias("closing_balance")))


def unusual_transactions(transactions: DataFrame, days: int = 30, min_prior: int = 10, factor: int = 10) -> DataFrame:
    """Transactions above ``factor`` times the mean of the account's transactions in the ``days`` before.

    Every transaction adds its amount to a running sum when it happens and takes it out again ``days`` later,
    so the sum of all changes before an instant covers exactly the transactions in reach. A task holds all
    changes of an account at once, but only one day's of a busy account, whose running sum is its total up to
    the day plus the changes earlier that day. Transactions at the same instant do not count for each other.
    """
    txns = with_busy(distinct_transactions(transactions).where(
        F.col("user_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_date").isNotNull()), transactions)
    end = F.col("transaction_date") + F.make_dt_interval(F.lit(days))
    changes = F.inline(F.array(
        F.struct(F.col("transaction_date").alias("_at"), F.col("amount").alias("_change"), F.lit(1).alias("_n")),
        F.struct(end.alias("_at"), (-F.col("amount")).cast("decimal(18,2)").alias("_change"), F.lit(-1).alias("_n"))))

    def busy_day(at: str | Column) -> Column:
        return F.when(F.col("_busy"), F.to_date(at))

    # Transactions are dealt before they become two changes each; those of busy accounts go to both days.
    dealt = txns.select("transaction_id", "user_id", "amount", "transaction_date", "_busy", F.explode(
        F.array_distinct(F.array(busy_day("transaction_date"), busy_day(end)))).alias("_day")).repartition("user_id", "_day")
    earlier = ("OVER (PARTITION BY user_id, _day ORDER BY _at "
               "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    today = dealt.select("*", changes).where(busy_day("_at").eqNullSafe(F.col("_day"))).select(
        "*", F.expr(f"sum(_change) {earlier}").alias("_sum_today"), F.expr(f"sum(_n) {earlier}").alias("_n_today")).where("_n = 1")
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    until = (txns.where("_busy").select("user_id", changes).groupBy("user_id", F.to_date("_at").alias("_day"))
             .agg(F.sum("_change").alias("_s"), F.sum("_n").alias("_c"))
             .select("user_id", "_day", F.sum("_s").over(before).alias("_sum_before"), F.sum("_c").over(before).alias("_n_before")))
    total = (F.coalesce("_sum_today", F.lit(0)) + F.coalesce("_sum_before", F.lit(0))).cast(MONEY_SUM)
    count = F.coalesce("_n_today", F.lit(0)) + F.coalesce("_n_before", F.lit(0))
    return (today.join(until, ["user_id", "_day"], "left")
            .withColumn("_total", total).withColumn("prior_transactions", count.cast("bigint"))
            .where((F.col("prior_transactions") >= min_prior) & (F.col("_total") > 0)
                   & (F.col("amount") * F.col("prior_transactions") > F.lit(factor) * F.col("_total")))
            .select("transaction_id", "user_id", "amount", "transaction_date", "prior_transactions",
                    double_ratio("_total", "prior_transactions").alias("prior_mean")))
