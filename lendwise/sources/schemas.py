"""Declared schemas of the lending tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("address", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("account_balance", MONEY),
])

LOANS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("interest_rate", RATE),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
])

REPAYMENTS = T.StructType([
    T.StructField("repayment_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("repayment_date", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("issue", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ADJUSTMENTS = T.StructType([
    T.StructField("adjustment_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

STATUS_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

INSTALMENTS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("instalment_number", T.IntegerType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("principal_due", MONEY),
    T.StructField("interest_due", MONEY),
])

TRANSACTION_FEED = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

REPAYMENT_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Typed row of one repayment file line once parsed.
FEED_REPAYMENT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("repayment_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("repayment_date", T.DateType()),
])

# Any line of a repayment file once parsed: typed values if valid, else the line and what is wrong with it.
PARSED_LINE = T.StructType([*FEED_REPAYMENT.fields, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
                            T.StructField("outcome", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "loans": LOANS,
    "repayments": REPAYMENTS,
    "account_transactions": TRANSACTIONS,
    "support_tickets": TICKETS,
    "ticket_status_changes": STATUS_CHANGES,
    "adjustments": ADJUSTMENTS,
    "repayment_feed": REPAYMENT_FEED,
    "loan_instalments": INSTALMENTS,
    "transaction_feed": TRANSACTION_FEED,
}


def schema_of(table: str) -> T.StructType:
    """The declared schema of a lending table."""
    try:
        return SCHEMAS[table]
    except KeyError:
        raise KeyError(f"unknown table {table!r}; known: {sorted(SCHEMAS)}") from None
