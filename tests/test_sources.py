"""Readers and writers: declared schemas, immutable snapshots, named views."""

import os
import tempfile

import pytest

from lendwise.sources import LendingTables, publish_view, read_csv_table, write_snapshot
from tests.compare import assert_same_rows


def test_csv_round_trip_keeps_declared_types(spark, small_dir):
    loans = LendingTables(spark, small_dir).loans
    folder = tempfile.mkdtemp(prefix="lendwise-csv-") + "/loans"
    loans.write.option("header", True).csv(folder)
    back = read_csv_table(spark, folder, "loans")
    assert back.schema == loans.schema
    assert_same_rows(back, [tuple(r) for r in loans.collect()])


def test_csv_with_a_wrong_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="lendwise-csv-")
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("loan,user,amount,rate,term,start\n1,2,3.00,4.00,6,2024-01-01\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "loans").collect()


def test_snapshot_never_overwrites(spark, small_dir):
    users = LendingTables(spark, small_dir).users
    target = tempfile.mkdtemp(prefix="lendwise-snap-") + "/users"
    write_snapshot(users, target)
    with pytest.raises(Exception):
        write_snapshot(users, target)
    with pytest.raises(ValueError):
        write_snapshot(users, os.path.join(small_dir, "users.parquet"),
                       source_paths=[os.path.join(small_dir, "users.parquet")])


def test_publish_view_is_readable_by_name(spark, small_dir):
    users = LendingTables(spark, small_dir).users
    view = publish_view(users.select("user_id"), "lendwise_user_ids")
    assert spark.table("lendwise_user_ids").count() == view.count() == users.count()


def test_reports_run_on_csv_folders(spark, small_dir, scratch, capsys):
    from lendwise.__main__ import main
    from lendwise.plans import reports
    for name in ("loans", "repayments"):
        LendingTables(spark, small_dir).table(name).repartition(3).write.option("header", True).csv(f"{scratch}/{name}.csv")
    main(["run", "loan_balances", scratch, "--csv", "--out", f"{scratch}/report"])
    assert_same_rows(spark.read.parquet(f"{scratch}/report"), [tuple(r) for r in reports.loan_balances(spark, small_dir).collect()])
