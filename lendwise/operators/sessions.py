"""Sessions of activity: an account's transactions that follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.activity import MONEY_SUM

COLUMNS = ["user_id", "session_start", "session_end", "transactions", "total_amount"]


def rejection(max_delay_hours: int = 72) -> Column:
    """Why a message takes no part in sessions; NULL if it does."""
    happened, received = F.col("transaction_date"), F.col("received_at")
    return (F.when(F.col("user_id").isNull(), F.lit("no_user"))
            .when(happened.isNull(), F.lit("no_date"))
            .when(happened > received, F.lit("dated_after_arrival"))
            .when(happened < received - F.make_dt_interval(hours=F.lit(max_delay_hours)), F.lit("too_late")))


def single_sessions(messages: DataFrame) -> DataFrame:
    """Every message as a session of its own. Messages of an account at the same instant are one session at once."""
    return messages.groupBy("user_id", F.col("transaction_date").alias("session_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount")).select(
        "user_id", "session_start", F.col("session_start").alias("session_end"), "transactions", "total_amount")


def joined_sessions(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of an account that begin at most ``gap_minutes`` after another one's end become one with it."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > reached + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    numbered = sessions.withColumn("_apart", apart.cast("int")).withColumn("_session", F.sum("_apart").over(order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("transactions").alias("transactions"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount")).select(*COLUMNS)


def account_sessions(feed: DataFrame, gap_minutes: int = 30, max_delay_hours: int = 72) -> DataFrame:
    """All sessions of a whole table of messages; repeated rows count once."""
    accepted = feed.dropDuplicates().where(rejection(max_delay_hours).isNull())
    return joined_sessions(single_sessions(accepted), gap_minutes)
