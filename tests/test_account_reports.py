"""Forecasts, misspelt accounts and active users, against plain versions on small tables."""

import datetime as dt
import itertools
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lendwise.operators import activity, clusters, forecast, misspelt, monitoring, retention, statements
from lendwise.plans import active_users, reports
from lendwise.sources import LendingTables
from lendwise.sources.schemas import TICKETS, TRANSACTIONS


def ranked_right(rows) -> float:
    """The share of defaulted and repaid pairs in which the defaulted loan has the higher probability; ties count half."""
    bad, good = ([r["default_probability"] for r in rows if r["defaulted"] is known] for known in (True, False))
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))


def test_forecast_tells_defaults_from_repaid_loans(spark, medium_dir):
    rows = reports.loan_default_forecast(spark, medium_dir).collect()
    assert sum(r["defaulted"] is not None for r in rows) > 200 and ranked_right(rows) > 0.8
    assert len({r["loan_id"] for r in rows}) == len(rows) and all(0 <= r["default_probability"] <= 1 for r in rows)
    assert all((r["defaulted"] is None) == (r["end_date"] >= dt.date(2025, 5, 1)) and r["end_date"] >= dt.date(2025, 1, 1) for r in rows)


def test_later_repayments_cannot_change_a_forecast(spark, small_dir):
    t = LendingTables(spark, small_dir)
    before = {r["loan_id"]: r for r in forecast.loan_default_forecast(t.loans, t.repayments).collect()}
    judged = t.loans.where(F.col("loan_id").isin(list(before))).select("loan_id", "start_date")
    late = t.repayments.join(judged, "loan_id").where(F.datediff("repayment_date", "start_date") >= 90).select("repayment_id")
    assert late.count() > 20
    after = {r["loan_id"]: r for r in forecast.loan_default_forecast(t.loans, t.repayments.join(late, "repayment_id", "left_anti")).collect()}
    assert before.keys() == after.keys() and any(before[i]["defaulted"] != after[i]["defaulted"] for i in before)
    assert all(abs(before[i]["default_probability"] - after[i]["default_probability"]) < 1e-9 for i in before)


def test_forecast_without_ended_loans(spark, small_dir):
    t = LendingTables(spark, small_dir)
    got = forecast.loan_default_forecast(t.loans, t.repayments, test_from="2000-01-01").collect()
    assert got and {r["default_probability"] for r in got} == {0.5}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def plain_pairs(users, most: int):
    known = [(u["user_id"], [u[c].lower() for c in misspelt.NAMES]) for u in users if all(u[c] is not None for c in misspelt.NAMES) and u["email"]]
    for (i, a), (j, b) in itertools.combinations(sorted(known), 2):
        if sum(abs(len(x) - len(y)) for x, y in zip(a, b)) <= most and (n := sum(map(edits, a, b))) <= most:
            yield i, j, n


@pytest.mark.parametrize("most", [0, 1, 2])
def test_misspelt_accounts_equal_a_comparison_of_all_pairs(spark, most):
    # Names and addresses are made up for the test.
    base = [("Anaïs", "Nguyễn", "a@x.org"), ("Jo", "Li", "jo@x.org"), ("Li", "Jo", "jo@x.org"), ("", "", "j@x"), ("A", None, "a@x.org"), ("A", "B", "")]
    changed = [("anais", "Nguyễn", "a@x.org"), ("naïs", "Nguyễn", "a@x.org"), ("Anaïss", "Nguyễn", "a@x.org"), ("Anaïs", "Nguyễn", "a@y.org"),
               ("Anaï", "sNguyễn", "a@x.org"), ("ANAÏS", "nguyễn", "A@x.org"), ("Anaïs", "Nguyen", "a@x.org"), ("J", "Li", "jo@x.org"), ("", "x", "j@x")]
    users = spark.createDataFrame([(i, *r) for i, r in enumerate(base + changed + base[:2])], "user_id long, first_name string, last_name string, email string")
    want = sorted(plain_pairs(users.collect(), most))
    assert len(want) > most and sorted(map(tuple, misspelt.misspelt_duplicates(users, most).collect())) == want


def test_misspelt_accounts_of_the_table(spark, small_dir):
    users = LendingTables(spark, small_dir).users
    assert sorted(map(tuple, reports.misspelt_duplicate_accounts(spark, small_dir).collect())) == sorted(plain_pairs(users.collect(), 1))


def test_active_users_from_daily_summaries(spark, medium_dir, scratch):
    txns = LendingTables(spark, medium_dir).account_transactions
    days = txns.where("user_id IS NOT NULL AND transaction_date IS NOT NULL").select("user_id", F.to_date("transaction_date").alias("d")).distinct().toPandas()
    active_users.add_transactions(spark, txns.where("transaction_id % 2 = 0"), scratch)
    active_users.add_transactions(spark, txns.where("transaction_id % 3 > 0 OR transaction_id % 2 = 1"), scratch)  # some of them again
    stored = active_users.stored_days(spark, scratch)
    got = retention.rolling_active_users(stored).collect()
    assert len(got) == 851
    for r in got[::17]:
        for n in (1, 7, 30):
            exact = days[(days.d <= r["day"]) & (days.d > r["day"] - dt.timedelta(n))].user_id.nunique()
            assert abs(r[f"active_{n}d"] - exact) <= 0.05 * exact
    year = days[(days.d >= dt.date(2024, 1, 1)) & (days.d <= dt.date(2024, 12, 31))].user_id.nunique()
    assert abs(retention.active_users(stored, "2024-01-01", "2024-12-31").first()[0] - year) <= 0.05 * year
    assert retention.active_users(stored, "1990-01-01", "1990-12-31").first()[0] == 0


def test_misspelt_accounts_are_not_sent_whole_to_every_task(spark, small_dir):
    plan = misspelt.misspelt_duplicates(LendingTables(spark, small_dir).users)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_rest" in plan and "BroadcastHashJoin [_rest" not in plan


def test_only_accounts_that_share_a_contact_are_followed(spark):
    chain = [(i, f"c{k}") for i in range(40) for k in (i * 7 % 40, (i * 7 + 1) % 40) if k]  # every contact but c0 links two accounts
    links = spark.createDataFrame([*chain, (90, "alone"), (91, "x"), (92, "x"), (92, "y")], "user_id long, contact string")
    assert sorted(map(tuple, clusters.connected_labels(links).collect())) == [*((i, 0) for i in range(40)), (91, 91), (92, 91)]


def test_a_busy_accounts_movements_are_not_gathered_in_one_task(spark, small_dir):
    t = LendingTables(spark, small_dir)
    plan = monitoring.balance_at_ticket(t.users, t.account_transactions, t.support_tickets)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan and "REPARTITION_BY_NUM" in plan


@pytest.fixture(scope="module")
def movements(spark):
    """Three accounts with 300, 60 and 12 transactions in 90 days, some at the same instant, some rows twice, and odd rows."""
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = [(i, user, D(rng.choice(["-3.00", "1.00", "2.50", "90.00", "400.00"])), rng.choice(["credit", "Debit", "fee", None]),
             start + dt.timedelta(hours=6 * rng.randrange(360), microseconds=rng.randrange(2)))
            for user, n in ((1, 300), (2, 60), (3, 12)) for i in range(n)]
    odd = [(1, None, D("9.00"), "credit", start), (2, 1, None, "debit", start), (3, 1, D("9.00"), "credit", None), (4, 9, D("9.00"), "credit", start)]
    return spark.createDataFrame(rows + rows[::7] + odd, TRANSACTIONS)


def plain_unusual(rows, days: int, factor: int):
    known = {r for r in map(tuple, rows) if None not in (r[1], r[2], r[4])}
    for i, user, amount, _, at in known:
        prior = [r[2] for r in known if r[1] == user and at - dt.timedelta(days) <= r[4] < at]
        if len(prior) >= 10 and sum(prior) > 0 and amount * len(prior) > factor * sum(prior):
            yield i, user, amount, at, len(prior), float(sum(prior)) / len(prior)


@pytest.mark.parametrize("busy", [0, 100, 10_000])
def test_unusual_transactions_equal_a_plain_comparison(movements, monkeypatch, busy):
    monkeypatch.setattr(activity, "BUSY", busy)
    for days in (30, 5):
        want = sorted(plain_unusual(movements.collect(), days, 3))
        assert len(want) > 10 and sorted(map(tuple, statements.unusual_transactions(movements, days, factor=3).collect())) == want


def plain_balance(ticket, balances, rows, as_of):
    i, user, at = ticket
    if user not in balances or at is None:
        return i, user, at, None, None, None
    known = {r for r in map(tuple, rows) if r[1] == user and (r[3] or "").lower() in ("credit", "debit") and r[4] and r[4] < as_of}
    undone = sum((r[2] or 0) * (1 if r[3].lower() == "credit" else -1) for r in known if r[4] > at)
    last = max(((r[4], r[0]) for r in known if r[4] <= at), default=(None, None))
    return i, user, at, balances[user] - undone, last[1], last[0]


@pytest.mark.parametrize("busy", [0, 100, 10_000])
def test_balances_at_tickets_equal_a_plain_comparison(spark, movements, monkeypatch, busy):
    monkeypatch.setattr(activity, "BUSY", busy)
    rows, balances, as_of = movements.collect(), {1: D("50.00"), 2: D("-7.00"), 3: D("0.00"), 4: D("1.00")}, dt.datetime(2025, 3, 20)
    times = [dt.datetime(2024, 12, 1), *(r["transaction_date"] for r in rows[::9]), dt.datetime(2025, 1, 9, 1), dt.datetime(2025, 6, 1), None]
    opened = [(i, (1, 2, 3, 4, 9, None)[i % 6], at) for i, at in enumerate(times * 6)]
    users = spark.createDataFrame(list(balances.items()), "user_id long, account_balance decimal(18,2)")
    tickets = spark.createDataFrame([(i, user, "x", "Open", at) for i, user, at in opened], TICKETS)
    got = monitoring.balance_at_ticket(users, movements, tickets.union(tickets), str(as_of)).orderBy("ticket_id")
    assert [tuple(r) for r in got.collect()] == [plain_balance(t, balances, rows, as_of) for t in opened]
    assert "CASE WHEN _busy" in got._jdf.queryExecution().optimizedPlan().toString()  # quiet accounts are not split by day


def test_only_busy_accounts_are_split_by_day(movements, monkeypatch):
    plan = statements.unusual_transactions(movements)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.count("RepartitionByExpression [user_id") == 1
    monkeypatch.setattr(activity, "BUSY", 100)
    monkeypatch.setattr(activity, "MOST_BUSY", 1)
    marked = activity.with_busy(movements, movements).where("_busy").select("user_id").distinct().collect()
    assert [r["user_id"] for r in marked] == [1]


@pytest.fixture()
def busy_account(spark):
    """One account with 40 transactions on each of 10 days and 10 instalments on each of 8 days: 32,000 pairs."""
    loans = spark.createDataFrame([(1, 5)], "loan_id long, user_id long")
    repayments = spark.range(80).selectExpr("id AS repayment_id", "1L AS loan_id", "date_add(DATE'2025-04-01', CAST(id % 8 AS INT)) AS repayment_date")
    transactions = spark.range(400).selectExpr("id AS transaction_id", "id - id + 5 AS user_id",
                                               "CAST(date_add(DATE'2025-04-01', CAST(id % 10 AS INT)) AS TIMESTAMP_NTZ) AS transaction_date")
    return loans, repayments, transactions


def largest_share(df) -> float:
    """The share of all rows that the busiest task writes."""
    counts = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)
