"""Named jobs, for the command line and for tests that run every report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwise.plans import accounts, active_users, audit, clean_tables, feed, history, loan_status, postings, reports, snapshots, status_refresh, views
from lendwise.streaming import jobs as streams
from lendwise.streaming import sessions

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every report job by name."""
    found: dict[str, Job] = {
        "loan_status_report": loan_status.loan_status_report,
        "post_balance_adjustments": postings.post_balance_adjustments,
        "publish_latest_transactions": views.publish_latest_transactions,
        "clean_user_contacts": snapshots.clean_user_contacts_snapshot,
        "normalize_ticket_statuses": snapshots.normalize_ticket_statuses_snapshot,
        "lending_audit_summary": audit.lending_audit_summary,
        "ingest_repayment_feed": feed.ingest_repayment_feed,
        "merge_repayment_feed": feed.merge_repayment_feed,
        "feed_quarantine": feed.feed_quarantine,
        "clean_lending_tables": clean_tables.clean_lending_tables,
        "merge_duplicate_accounts": accounts.merge_duplicate_accounts,
        "repayment_history": history.repayment_history,
        "refresh_loan_status": status_refresh.refresh_loan_status,
        "rolling_active_users": active_users.rolling_active_users,
        "stream_repayment_feed": streams.stream_repayment_feed,
        "stream_same_day_transactions": streams.stream_same_day_transactions,
        "stream_monthly_transaction_counts": streams.stream_monthly_transaction_counts,
        "stream_account_sessions": sessions.stream_account_sessions,
        "stream_rapid_transactions": streams.stream_rapid_transactions,
    }
    for name in reports.__all__:
        found[name] = getattr(reports, name)
    return found
