"""Reusable column expressions."""

from lendwise.functions.columns import (
    as_date, as_timestamp, ci_equals, count_where, day_label, days_between, double_ratio, end_date,
    full_name, month_label, months_before_midnight, percent_text, quarter_label, repayment_status,
    rounded_mean, rounded_ratio,
)

__all__ = [
    "as_date", "as_timestamp", "ci_equals", "count_where", "day_label", "days_between", "double_ratio",
    "end_date", "full_name", "month_label", "months_before_midnight", "percent_text", "quarter_label",
    "repayment_status", "rounded_mean", "rounded_ratio",
]
