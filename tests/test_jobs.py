"""Stored jobs: reruns add nothing, restarts lose nothing, streams equal batch results."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.operators import activity
from lendwise.operators.sessions import account_sessions, rejection
from lendwise.plans import postings, reports, views
from lendwise.sources import LendingTables
from lendwise.streaming.sessions import start_session_stream
from tests.compare import assert_same_rows


def fresh(prefix="lendwise-job-"):
    return tempfile.mkdtemp(prefix=prefix)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_posting_twice_posts_once(spark, small_dir):
    t = LendingTables(spark, small_dir)
    base = fresh()
    first = postings.run_post_balance_adjustments(spark, t.users, t.adjustments, base)
    second = postings.run_post_balance_adjustments(spark, t.users, t.adjustments, base)
    assert first == second
    expected = activity.apply_balance_adjustments(t.users, t.adjustments)
    assert_same_rows(spark.read.parquet(second), rows(expected))


def test_posting_follows_the_users_table(spark, small_dir, scratch):
    t = LendingTables(spark, small_dir)
    early = t.adjustments.where("adjustment_id % 2 = 0")
    postings.run_post_balance_adjustments(spark, t.users.where("user_id % 2 = 0"), early, scratch)
    grown = postings.run_post_balance_adjustments(spark, t.users, t.adjustments, scratch)
    assert_same_rows(spark.read.parquet(grown), rows(activity.apply_balance_adjustments(t.users, t.adjustments)))


def test_stored_columns_are_listed(spark, small_dir, scratch):
    for name in ("account_transactions", "support_tickets", "loans"):
        LendingTables(spark, small_dir).table(name).limit(0).withColumn("branch", F.lit("a")).write.parquet(f"{scratch}/{name}.parquet")
    listed = reports.table_schemas(spark, scratch).where("table_name = 'loans'").collect()
    assert [r["column_name"] for r in listed][-1] == "branch" and len(listed) == 7


def _land_in_parts(spark, src, table, parts):
    """Copy a table into a landing folder as ``parts`` files, in row order."""
    folder = fresh("lendwise-landing-")
    df = src.table(table).withColumn("_n", F.monotonically_increasing_id())
    total = df.count()
    bounds = [round(total * i / parts) for i in range(parts + 1)]
    ordered = df.withColumn("_i", F.row_number().over(Window.orderBy("_n")) - 1)
    files = []
    for i in range(parts):
        part = ordered.where((F.col("_i") >= bounds[i]) & (F.col("_i") < bounds[i + 1])).drop("_n", "_i")
        staging = fresh("lendwise-part-")
        part.coalesce(1).write.mode("errorifexists").parquet(staging + "/p")
        name = [f for f in os.listdir(staging + "/p") if f.endswith(".parquet")][0]
        files.append((os.path.join(staging, "p", name), os.path.join(folder, f"part-{i:03d}.parquet")))
    return folder, files


def _arrive(files):
    for src, dst in files:
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())


def test_sessions_survive_a_restart_and_late_messages(spark, small_dir, scratch):
    t = LendingTables(spark, small_dir)
    folder, files = _land_in_parts(spark, t, "transaction_feed", 5)
    still_open = []
    for file in files:  # each message file is read by a new start of the query
        _arrive([file])
        _, monitor = start_session_stream(spark, folder, scratch, glob="*.parquet")
        still_open.append(monitor.open.newest(spark).count())
    whole = t.transaction_feed
    assert_same_rows(monitor.current(spark), rows(account_sessions(whole)))
    assert still_open[-1] < monitor.closed.read(spark).count() / 2
    set_aside = whole.dropDuplicates().withColumn("reason", rejection()).where("reason IS NOT NULL")
    assert_same_rows(monitor.rejected.read(spark).select(*set_aside.columns), rows(set_aside))


def test_published_view_reads_current_rows(spark, small_dir):
    data = fresh("lendwise-live-")
    t = LendingTables(spark, small_dir)
    t.users.write.parquet(data + "/users.parquet")
    t.account_transactions.limit(200).write.parquet(data + "/account_transactions.parquet")
    view = views.publish_latest_transactions_view(spark, data, name="latest_tx_test")
    before = view.count()
    t.account_transactions.write.mode("append").parquet(data + "/account_transactions.parquet")
    after = spark.newSession().table("latest_tx_test").count()
    assert after > before
