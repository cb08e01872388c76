"""Job that merges duplicate accounts and moves everything they own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.accounts import merge_accounts, merged_into, repoint
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables, write_snapshot

OWNED = {"loans": "loans", "account_transactions": "transactions", "support_tickets": "tickets", "adjustments": "adjustments"}


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts after merging, with how many accounts each stands for and how many rows it owns.

    A new version holds the merged users, the four re-pointed tables and ``merged_accounts``, which records
    where each merged account went. The tables read are never written.
    """
    t = LendingTables(spark, data_dir)
    base = f"{shared_dir(spark)}/merge_duplicate_accounts/{tables.fingerprint(data_dir)}"
    version = tables.new_version()
    paths = {name: f"{base}/{version}/{name}.parquet" for name in ("merged_accounts", "users", *OWNED)}
    merged = spark.read.parquet(write_snapshot(merged_into(t.users), paths["merged_accounts"]))
    write_snapshot(merge_accounts(t.users, merged), paths["users"])
    for name in OWNED:
        write_snapshot(repoint(t.table(name), merged), paths[name])
    tables.commit(spark, base, version, paths)
    users = spark.read.parquet(paths["users"]).select("user_id", "accounts", "registration_date", "account_balance")
    owned = [spark.read.parquet(paths[name]).where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias(label)) for name, label in OWNED.items()]
    return reduce(lambda left, right: left.join(right, "user_id", "left"), owned, users).fillna(0, list(OWNED.values()))
