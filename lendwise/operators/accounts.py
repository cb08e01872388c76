"""Merging accounts that one person opened twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.activity import MONEY_SUM


def _persons(users: DataFrame) -> DataFrame:
    """``users`` with ``_person``: equal for accounts of the same names and email, ignoring case.

    An account that lacks one of them is a person of its own, named by its id.
    """
    traits = F.array(*[F.lower(c) for c in ("first_name", "last_name", "email")])
    complete = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & (F.col("email") != "")
    return users.withColumn("_person", F.when(complete, traits).otherwise(F.array(F.col("user_id").cast("string"))))


def merged_into(users: DataFrame) -> DataFrame:
    """(user_id, merged_into) of every account that goes into an earlier one."""
    persons = _persons(users).select("user_id", "_person")
    first = persons.groupBy("_person").agg(F.min("user_id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return persons.join(first, "_person").where("user_id != merged_into").select("user_id", "merged_into")


def merge_accounts(users: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per account left: its own details, the earliest registration, the summed balance, and ``accounts``."""
    moved = users.join(merged, "user_id", "left").withColumn("_into", F.coalesce("merged_into", "user_id"))
    own = [c for c in users.columns if c not in ("user_id", "registration_date", "account_balance")]
    totals = moved.groupBy("_into").agg(
        F.min_by(F.struct(*own), "user_id").alias("_own"), F.min("registration_date").alias("registration_date"),
        F.sum("account_balance").cast(MONEY_SUM).alias("account_balance"), F.count(F.lit(1)).alias("accounts"))
    kept = [F.col("_into").alias(c) if c == "user_id" else F.col(f"_own.{c}") if c in own else F.col(c) for c in users.columns]
    return totals.select(*kept, "accounts")


def repoint(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the ids of merged accounts replaced; rows of other, unknown or no accounts stay as they are."""
    ids = merged.select(F.col("user_id").alias("_old"), "merged_into")
    return rows.join(ids, rows["user_id"] == ids["_old"], "left").select(
        *[F.coalesce("merged_into", "user_id").alias(c) if c == "user_id" else F.col(c) for c in rows.columns])
