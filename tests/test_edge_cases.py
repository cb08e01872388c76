"""Hand-built inputs with a worked-out expected answer for each rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise.operators import activity, loans, quality, support
from lendwise.sources.schemas import schema_of, ADJUSTMENTS, LOANS, REPAYMENTS, TICKETS, TRANSACTIONS, USERS

D = dt.date
T = dt.datetime
AS_OF = D(2024, 2, 29)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def book(spark):
    # Six loans of 100.00 over six months; loans 1 and 2 belong to user 1, the rest to user 2.
    starts = {1: D(2023, 1, 10), 2: D(2023, 1, 10), 3: D(2023, 1, 10), 4: D(2023, 1, 10), 5: D(2023, 8, 31),
              6: D(2024, 1, 10)}
    loan_rows = [(i, 1 if i <= 2 else 2, money(100), money(5), 6, starts[i]) for i in range(1, 7)]
    pays = {1: [40, 60], 2: [120], 3: [30], 5: [30]}
    rep_rows, rid = [], 1
    for loan, amounts in pays.items():
        for a in amounts:
            rep_rows.append((rid, loan, money(a), D(2023, 3, 1)))
            rid += 1
    users = spark.createDataFrame([(1, "Ann", "Lee", None, None, None, None, D(2022, 1, 1), money(10)),
                                   (2, "Bo", "Kim", None, None, None, None, D(2022, 1, 1), money(20))], USERS)
    return users, spark.createDataFrame(loan_rows, LOANS), spark.createDataFrame(rep_rows, REPAYMENTS)


def labels(df, col):
    return {r["loan_id"]: r[col] for r in df.collect()}


def test_loan_labels_at_a_boundary_date(book):
    users, ln, rp = book
    assert labels(loans.loan_summary(users, ln, rp, AS_OF).withColumnRenamed("loan_id", "loan_id"), "loan_status") == {
        1: "Repaid", 2: "Repaid", 3: "Overdue", 4: "Overdue", 5: "Active", 6: "Active"}
    assert labels(loans.matured_loan_settlement(ln, rp, AS_OF), "status") == {
        1: "Fully_paid", 2: "Overpayment", 3: "Underpayment", 5: "Underpayment"}
    assert labels(loans.repayment_status_basic(ln, rp), "repayment_status") == {
        1: "Repaid", 2: "Repaid", 3: "Partially Paid", 4: "Partially Paid", 5: "Partially Paid", 6: "Partially Paid"}
    assert labels(loans.repayment_status_report(ln, rp, AS_OF), "repayment_status") == {
        1: "Repaid", 2: "Repaid", 3: "Overdue", 4: "Overdue", 5: "Partially Paid", 6: "Unpaid"}
    assert labels(loans.repayment_performance(users, ln, rp), "repayment_status") == {
        1: "Fully Paid", 2: "Overpaid", 3: "Negative", 5: "Negative"}
    assert sorted(r["loan_id"] for r in loans.overpaid_loans(ln, rp).collect()) == [1, 2]
    assert sorted(r["loan_id"] for r in loans.repeat_borrower_payoffs(users, ln, rp).collect()) == [1, 2]


def test_matured_loans_literal_and_corrected(book):
    users, ln, rp = book
    assert loans.matured_loans(users, ln, rp, AS_OF).count() == 6
    corrected = loans.matured_loans(users, ln, rp, AS_OF, corrected=True).collect()
    assert len(corrected) == 5 and all(r["days_past_due"] >= 0 for r in corrected)
    on_day = [r for r in corrected if r["loan_id"] == 5]
    assert on_day[0]["days_past_due"] == 0


def test_rollup_labels_with_a_null_user(spark):
    txns = spark.createDataFrame([(1, None, money(5), "credit", T(2024, 1, 1, 10, 0, 0))], TRANSACTIONS)
    literal = sorted(r["group_level"] for r in activity.transaction_rollup(txns).collect())
    corrected = sorted(r["group_level"] for r in activity.transaction_rollup(txns, corrected=True).collect())
    assert literal == ["Total", "Total", "Total"]
    assert corrected == ["Detailed", "Total", "User subtotal"]


def test_gaps_cohorts_and_first_transactions(spark):
    rows = [(1, 7, money(1), "debit", T(2024, 1, 15, 10, 59, 0)), (2, 7, money(1), "debit", T(2024, 2, 10, 11, 1, 0)),
            (3, 7, money(1), "debit", T(2024, 2, 20, 13, 0, 0)), (4, 8, money(1), "debit", T(2024, 3, 1, 10, 59, 0)),
            (5, 8, money(1), "debit", T(2024, 3, 1, 11, 1, 0)), (6, 8, money(1), "debit", T(2024, 3, 1, 13, 0, 0))]
    txns = spark.createDataFrame(rows, TRANSACTIONS)
    gaps = {r["user_id"]: r["avg_time_gap"] for r in activity.avg_transaction_gap(txns).collect()}
    assert gaps[8] == pytest.approx(0.5)
    literal = {(r["activity_month"], r["month_offset"]) for r in activity.cohort_retention(txns).collect()
               if r["cohort_month"] == "2024-01"}
    assert literal == {("2024-01", 0), ("2024-02", 0), ("2024-02", 1)}
    corrected = {(r["activity_month"], r["month_offset"])
                 for r in activity.cohort_retention(txns, corrected=True).collect() if r["cohort_month"] == "2024-01"}
    assert corrected == {("2024-01", 0), ("2024-02", 1)}


def test_postings_equal_one_by_one(spark):
    users = spark.createDataFrame([(1, "A", "B", None, None, None, None, None, money(10)),
                                   (2, "C", "D", None, None, None, None, None, money(10)),
                                   (3, "E", "F", None, None, None, None, None, None)], USERS)
    ts = T(2025, 5, 1, 0, 0, 0)
    adj = spark.createDataFrame([(1, 1, money(5), "deposit", ts), (2, 1, money(20), "WITHDRAWAL", ts),
                                 (3, 1, money(3), "fee", ts), (3, 1, money(3), "fee", ts),
                                 (4, 2, None, "deposit", ts), (5, 3, money(1), "deposit", ts),
                                 (6, 99, money(1), "deposit", ts), (7, 2, money(1), "deposit ", ts)], ADJUSTMENTS)
    out = {r["user_id"]: r["account_balance"] for r in activity.apply_balance_adjustments(users, adj).collect()}
    assert out == {1: money(-5), 2: None, 3: None}


def test_describe_tables_lists_declared_types(spark):
    t = spark.createDataFrame([], TRANSACTIONS)
    rows = quality.describe_tables(spark, {"account_transactions": t}).collect()
    assert [(r["column_position"], r["column_name"], r["data_type"]) for r in rows] == [
        (1, "transaction_id", "bigint"), (2, "user_id", "bigint"), (3, "amount", "decimal(18,2)"),
        (4, "transaction_type", "string"), (5, "transaction_date", "timestamp_ntz")]


def test_ticket_resolution_time(spark):
    tickets = spark.createDataFrame([(i, 5, "x", "open", T(2024, 4, i, 8, 0, 0)) for i in (1, 2, 3)], TICKETS)
    changes = spark.createDataFrame([(1, 1, "open", T(2024, 4, 1, 8, 0, 0)), (2, 1, "Closed", T(2024, 4, 2, 8, 0, 0)),
                                     (3, 2, "closed", T(2024, 4, 3, 8, 0, 0)), (4, 2, "open", T(2024, 4, 4, 8, 0, 0)),
                                     (5, 3, "closed", None)], schema_of("ticket_status_changes"))
    assert [tuple(r) for r in support.ticket_resolution_time(tickets, changes).collect()] == [(5, "2024-04", 3, 1, 24.0, 24.0)]


def test_column_profile_counts_every_column_apart(spark):
    # Made-up tickets: a repeated row, an empty text, surrounding spaces and letters outside the basic plane.
    rows = [(1, 7, "ünï 😀", "Open", T(2025, 1, 1)), (1, 7, "ünï 😀", "Open", T(2025, 1, 1)), (2, None, "", "open", None), (3, 7, " ", None, None)]
    got = quality.column_profile(spark.createDataFrame(rows, TICKETS), "support_tickets")
    assert [tuple(r) for r in got.collect()] == [
        ("support_tickets", "ticket_id", "bigint", 4, 0, 3, None), ("support_tickets", "user_id", "bigint", 4, 1, 1, None),
        ("support_tickets", "issue", "string", 4, 0, 3, 11), ("support_tickets", "status", "string", 4, 1, 2, 12),
        ("support_tickets", "created_at", "timestamp_ntz", 4, 2, 1, None)]
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()  # no row is copied once per column
    empty = quality.column_profile(spark.createDataFrame([], TICKETS), "support_tickets").collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0, 0 if c in ("issue", "status") else None) for c in TICKETS.names]
