"""One job per report: ``job(spark, data_dir)`` reads the tables under
``data_dir`` (``<table>.parquet``) and returns the report with its default
parameters as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import loans as L
from lendwise.operators import activity as A
from lendwise.operators import cleaning as C
from lendwise.operators import clusters as K
from lendwise.operators import insights as I
from lendwise.operators import forecast, interest, misspelt, monitoring, retention, settlement, statements
from lendwise.operators import quality as Q
from lendwise.operators import support as S
from lendwise.operators import portfolio as P
from lendwise.sources import LendingTables, preview_rows
from lendwise.sources.tables import table_path


def _t(spark: SparkSession, data_dir: str) -> LendingTables:
    return LendingTables(spark, data_dir)


# Loan balances and status

def loan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.loan_balances(t.loans, t.repayments)


def overpaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.overpaid_loans(t.loans, t.repayments)


def days_to_repay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.days_to_repay(t.users, t.loans, t.repayments)


def matured_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.matured_loans(t.users, t.loans, t.repayments)


def matured_loans_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.matured_loans(t.users, t.loans, t.repayments, corrected=True)


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.loan_summary(t.users, t.loans, t.repayments)


def matured_loan_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.matured_loan_settlement(t.loans, t.repayments)


def repayment_status_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.repayment_status_basic(t.loans, t.repayments)


def repayment_status_basic_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.repayment_status_basic(t.loans, t.repayments, corrected=True)


def repayment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.repayment_performance(t.users, t.loans, t.repayments)


def repeat_borrower_payoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return L.repeat_borrower_payoffs(t.users, t.loans, t.repayments)



# Portfolio metrics and repayment timing

def avg_repayment_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.avg_repayment_by_term(t.loans, t.repayments)


def repayment_vs_term_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.repayment_vs_term_avg(t.loans, t.repayments)


def loans_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.loans_by_quarter(_t(spark, data_dir).loans)


def repayment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.repayment_intervals(t.loans, t.repayments)


def rapid_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.rapid_repayments(t.loans, t.repayments, t.account_transactions)


def rapid_repayments_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.rapid_repayments(t.loans, t.repayments, t.account_transactions, corrected=True)


def user_repayment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.user_repayment_ratio(t.loans, t.repayments)


def user_repayment_ratio_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.user_repayment_ratio(t.loans, t.repayments, corrected=True)


def repayment_rate_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.repayment_rate_by_term(t.loans, t.repayments)


def repayment_rate_by_term_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.repayment_rate_by_term(t.loans, t.repayments, corrected=True)


def borrower_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.borrower_ratio(t.users, t.loans)


def loan_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.loan_participation(t.users, t.loans)


def user_loan_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.user_loan_share(_t(spark, data_dir).loans)


# Transactions, activation and retention


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.user_spend(t.users, t.account_transactions)

def monthly_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.monthly_transaction_counts(t.account_transactions)

def same_day_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.same_day_transactions(t.account_transactions)

def activation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.activation_delay(t.users, t.account_transactions)

def monthly_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.monthly_activity_rank(t.account_transactions)

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.cohort_retention(t.account_transactions)

def cohort_retention_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.cohort_retention(t.account_transactions, corrected=True)

def high_balance_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.high_balance_users(t.users)

def recent_activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.recent_activity_pairs(t.account_transactions, t.loans, t.repayments)

def recent_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.recent_active_users(t.account_transactions, t.loans, t.repayments)

def avg_transaction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.avg_transaction_rank(t.account_transactions)

def credit_debit_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.credit_debit_imbalance(t.account_transactions)

def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.transaction_rollup(t.account_transactions)

def transaction_rollup_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.transaction_rollup(t.account_transactions, corrected=True)

def early_activators(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.early_activators(t.users, t.account_transactions)

def avg_transaction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return A.avg_transaction_gap(t.account_transactions)


# Support tickets


def open_ticket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.open_ticket_share(t.users, t.support_tickets)

def ticket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.ticket_coverage(t.users, t.support_tickets)

def ticket_coverage_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.ticket_coverage(t.users, t.support_tickets, corrected=True)

def ticket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.ticket_rank(t.users, t.support_tickets)

def top_ticket_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.top_ticket_submitters(t.users, t.support_tickets)

def ticket_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.ticket_status_summary(t.support_tickets)

def monthly_ticket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.monthly_ticket_volume(t.support_tickets)

def ticket_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.ticket_resolution_time(t.support_tickets, t.ticket_status_changes)


# Data-quality audits


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types as stored, read from the files' metadata."""
    return Q.describe_tables(spark, {name: spark.read.parquet(table_path(data_dir, name))
                                     for name in ("account_transactions", "support_tickets", "loans")})

def transaction_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.completeness(t.account_transactions, {"user_id": "user_id_not_null", "amount": "amount_not_null"})

def loan_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.completeness(t.loans, {"user_id": "user_id_not_null", "amount": "loan_amount_not_null"}, total_name="total_loans")

def nonpositive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.nonpositive(t.account_transactions, "amount")

def nonpositive_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.nonpositive(t.loans, "amount")

def transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.value_domain(t.account_transactions, "transaction_type")

def ticket_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.value_domain(t.support_tickets, "status")

def blank_ticket_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.blank_values(t.support_tickets, "issue")

def repeat_ticket_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.duplicate_keys(t.support_tickets, ["user_id"])

def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.duplicate_keys(t.account_transactions, ["transaction_id"])

def duplicate_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.duplicate_keys(t.support_tickets, ["ticket_id"])

def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.duplicate_keys(t.loans, ["loan_id"])

def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.orphans(t.account_transactions, t.users, "user_id")

def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.orphans(t.loans, t.users, "user_id")

def future_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.future_dated(t.account_transactions, "transaction_date")


# Profiling and cleaning


def user_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.null_profile(t.users)

def ticket_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.null_profile(t.support_tickets)

def transaction_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.null_profile(t.account_transactions)

def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.duplicate_users(t.users)

def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.invalid_emails(t.users)

def invalid_emails_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.invalid_emails(t.users, corrected=True)

def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return C.normalize_phones(t.users)

def preview_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preview_rows(t.users, ["user_id", "registration_date"], "user_id", 10)


def find_users_by_name(spark: SparkSession, data_dir: str, first: str | None = None,
                       last: str | None = None) -> DataFrame:
    """Accounts with a given name; by default the name of the first suspected duplicate.

    Without a name, the lowest-id account reported by ``duplicate_users``
    that has both names picks the name to inspect.
    """
    t = _t(spark, data_dir)
    if first is None or last is None:
        dup = C.duplicate_users(t.users).where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        pick = dup.orderBy("user_id").select("first_name", "last_name").limit(1).collect()
        if not pick:
            return t.users.limit(0)
        first, last = pick[0]["first_name"], pick[0]["last_name"]
    return C.find_users_by_name(t.users, first, last)


# Trends, profiles and scores


def monthly_delinquency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.monthly_delinquency_trend(t.loans, t.repayments)

def loan_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.loan_aging(t.loans, t.repayments)

def cohort_loan_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.vintage_curve(t.loans, t.repayments)

def borrower_exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.borrower_exposure(t.loans, t.repayments)

def repayment_schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.schedule_adherence(t.loans, t.repayments)

def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.roll_rates(t.loans, t.repayments)

def portfolio_status_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.portfolio_status_by_quarter(t.loans, t.repayments)

def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.user_activity_profile(t.users, t.loans, t.repayments, t.account_transactions, t.support_tickets)

def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.rfm_scores(t.users, t.account_transactions)

def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.approx_monthly_active_users(t.account_transactions)

def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return I.approx_cohort_retention(t.account_transactions)

def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return K.duplicate_user_clusters(t.users)


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return statements.monthly_statements(t.users, t.account_transactions)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.unusual_transactions(_t(spark, data_dir).account_transactions)


def loan_interest_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return interest.interest_accrual(t.loans, t.repayments)


def instalment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return settlement.instalment_settlement(t.loan_instalments, t.repayments)


def transactions_while_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return monitoring.transactions_while_overdue(t.users, t.loans, t.repayments, t.account_transactions)


def balance_at_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return monitoring.balance_at_ticket(t.users, t.account_transactions, t.support_tickets)


def account_silence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.account_silence_curve(_t(spark, data_dir).account_transactions)


def loan_default_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return forecast.loan_default_forecast(t.loans, t.repayments)


def misspelt_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspelt.misspelt_duplicates(_t(spark, data_dir).users)


__all__ = sorted(n for n, f in list(globals().items())
                 if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == __name__)
