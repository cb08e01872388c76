"""How long accounts stay active, and how many are active in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import as_date, as_timestamp


def account_silence_curve(transactions: DataFrame, as_of="2025-05-01", quiet_days: int = 90) -> DataFrame:
    """Share of accounts still active by days since their first transaction: a Kaplan-Meier estimate.

    An account falls silent on the first day after which it has no transaction for ``quiet_days`` days. Accounts
    that had not fallen silent when the observation ended count as at risk up to then, so that young accounts do
    not bend the curve. Transactions become one row per account and day before the windows see them, and the last
    window sees one row per lifetime.
    """
    cutoff = F.date_sub(as_date(as_of), quiet_days + 1)
    days = (transactions.where(F.col("user_id").isNotNull() & (F.col("transaction_date") < as_timestamp(f"{as_of} 00:00:00")))
            .select("user_id", F.to_date("transaction_date").alias("_day")).distinct())
    following = F.lead("_day").over(Window.partitionBy("user_id").orderBy("_day"))
    silent = F.when((F.col("_day") <= cutoff) & F.coalesce(F.datediff(following, "_day") > quiet_days, F.lit(True)), F.col("_day"))
    accounts = (days.withColumn("_silent", silent).groupBy("user_id").agg(F.min("_day").alias("_first"), F.min("_silent").alias("_silent"))
                .where(F.col("_first") <= cutoff))
    lifetimes = accounts.groupBy(F.datediff(F.coalesce("_silent", cutoff), "_first").cast("bigint").alias("days")).agg(
        F.count(F.lit(1)).alias("_accounts"), F.count("_silent").alias("fell_silent"))
    longer = Window.orderBy(F.col("days").desc())
    at_risk = lifetimes.withColumn("at_risk", F.sum("_accounts").over(longer)).where("fell_silent > 0")
    left = F.product(1 - F.col("fell_silent") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "fell_silent", left.alias("still_active"))


#: Sketches of 2**SKETCH_BITS registers estimate within about 0.8 % (one standard deviation) and take 16 KB at most.
SKETCH_BITS = 14


def daily_users(transactions: DataFrame) -> DataFrame:
    """One sketch of the active users per calendar day: (day, users). Sketches of several days or batches can be merged."""
    return (transactions.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")))


def active_users(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """One row with the estimated number of users active from ``first_day`` to ``last_day``, both included."""
    within = summaries.where(F.col("day").between(as_date(first_day), as_date(last_day)))
    return within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double").alias("active_users"))


def rolling_active_users(summaries: DataFrame, first_day="2023-01-01", last_day="2025-04-30", periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every day from ``first_day`` to ``last_day``, the estimated users active in the days up to it: active_1d and so on.

    Each day's sketch is merged into every day that it still counts for. That is work in proportion to the number of
    days, however many transactions there were.
    """
    start, end = as_date(first_day), as_date(last_day)
    merged = summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    ahead = merged.select("users", "day", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("_age"))
    ahead = ahead.select("users", "_age", F.date_add("day", F.col("_age")).alias("day")).where(F.col("day").between(start, end))
    counts = ahead.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_age") < n, F.col("users")))).alias(f"active_{n}d") for n in periods])
    days = summaries.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("day"))
    return days.join(counts, "day", "left").select("day", *[F.coalesce(f"active_{n}d", F.lit(0)).cast("double").alias(f"active_{n}d") for n in periods])
