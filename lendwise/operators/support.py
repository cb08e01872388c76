"""Support tickets: open-ticket shares, coverage, ranks and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import ci_equals, count_where, full_name, month_label, percent_text
from lendwise.operators.ranking import with_rank


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with exact repeated rows counted once; a re-exported id with another status stays."""
    return tickets.dropDuplicates()


def _ticket_counts(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))


def open_ticket_share(users: DataFrame, tickets: DataFrame, min_open: int = 2) -> DataFrame:
    """Known users with at least ``min_open`` open tickets and open tickets as a share of theirs."""
    per_user = (distinct_tickets(tickets).where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(count_where(ci_equals("status", "open")).alias("open_tickets"),
                     F.count(F.lit(1)).alias("_all"))
                .where(F.col("open_tickets") >= min_open))
    return (per_user.join(users.select("user_id", "first_name", "last_name"), "user_id")
            .select("user_id", "first_name", "last_name", "open_tickets",
                    percent_text("open_tickets", "_all").alias("open_ticket_pct")))


def ticket_coverage(users: DataFrame, tickets: DataFrame, corrected: bool = False) -> DataFrame:
    """One row: users with and without tickets and the submission rate.

    The literal form divides by the rows of users joined to their tickets,
    which understates the rate once anyone has two tickets. A real report
    should use ``corrected=True``, which divides by the number of users.
    """
    ids = users.select("user_id").where(F.col("user_id").isNotNull())
    known = ids.distinct()
    counts = _ticket_counts(distinct_tickets(tickets).where(F.col("user_id").isNotNull()))
    joined = ids.join(counts, "user_id", "left")
    agg = joined.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("user_id"))).alias("users_with_tickets"),
        F.sum(F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))).alias("_pairs"))
    if corrected:
        # counts has one row per user, so the left join keeps one row per known user.
        agg = known.join(counts, "user_id", "left").agg(F.count(F.lit(1)).alias("total_users"),
                                                        F.count("_n").alias("users_with_tickets"))
        den = F.col("total_users")
    else:
        den = F.col("_pairs")
    return agg.select("total_users", "users_with_tickets",
                      (F.col("total_users") - F.col("users_with_tickets")).alias("users_without_tickets"),
                      percent_text("users_with_tickets", den).alias("ticket_submission_rate"))


def ticket_rank(users: DataFrame, tickets: DataFrame) -> DataFrame:
    """Known users dense-ranked by their number of tickets, highest first."""
    counts = _ticket_counts(distinct_tickets(tickets).where(F.col("user_id").isNotNull()))
    known = counts.join(users.select("user_id", "first_name", "last_name"), "user_id").withColumnRenamed(
        "_n", "total_tickets")
    ranked = with_rank(known, "total_tickets", "ticket_rank", descending=True, dense=True, bounded=True)
    return ranked.select("user_id", full_name().alias("full_name"), "total_tickets", "ticket_rank")


def top_ticket_submitters(users: DataFrame, tickets: DataFrame, max_rank: int = 5) -> DataFrame:
    """Submitters in the ``max_rank`` highest distinct ticket counts, known users only.

    Ranking happens before unknown ids are dropped, so a rank held only by
    unknown submitters is missing from the result.
    """
    counts = _ticket_counts(distinct_tickets(tickets)).withColumnRenamed("_n", "ticket_count")
    ranked = with_rank(counts, "ticket_count", "ticket_rank", descending=True, dense=True, bounded=True)
    return (ranked.where(F.col("ticket_rank") <= max_rank)
            .join(users.select("user_id", "first_name", "last_name"), "user_id")
            .select("user_id", "ticket_count", "ticket_rank", "first_name", "last_name"))


def ticket_status_summary(tickets: DataFrame) -> DataFrame:
    """One line per submitter, like ``Open: 2, Closed: 0, Pending: 1``."""
    per_user = distinct_tickets(tickets).groupBy("user_id").agg(
        count_where(ci_equals("status", "open")).alias("_o"),
        count_where(ci_equals("status", "closed")).alias("_c"),
        count_where(ci_equals("status", "pending")).alias("_p"))
    return per_user.select("user_id", F.format_string("Open: %d, Closed: %d, Pending: %d", "_o", "_c", "_p")
                           .alias("ticket_summary"))


def monthly_ticket_volume(tickets: DataFrame) -> DataFrame:
    """Tickets opened per month and lower-cased status, with distinct submitters."""
    return (distinct_tickets(tickets)
            .groupBy(month_label("created_at").alias("month"), F.lower("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct("user_id").alias("submitters")))


def opened_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket with the submitter and time of its earliest row: (ticket_id, user_id, created_at)."""
    opened = tickets.groupBy("ticket_id").agg(F.min(F.struct(
        F.col("created_at").isNull(), "created_at", F.col("user_id").isNull(), "user_id")).alias("_open"))
    return opened.select("ticket_id", "_open.user_id", "_open.created_at")


def ticket_resolution_time(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Time from opening to resolution, per submitter and month opened.

    A ticket opened with its earliest row. It is resolved when its last status change closed it, not before
    it opened; a ticket opened again is unresolved until closed once more. Both come from struct aggregates,
    so neither repeated rows nor a ticket with very many changes matter.
    """
    last = (changes.where(F.col("changed_at").isNotNull() & F.col("ticket_id").isNotNull()).groupBy("ticket_id")
            .agg(F.max(F.struct("changed_at", "change_id", "status")).alias("_last")))
    resolved = ci_equals("_last.status", "closed") & (F.col("_last.changed_at") >= F.col("created_at"))
    hours = F.when(resolved, F.timestamp_diff("SECOND", F.col("created_at"), F.col("_last.changed_at")) / F.lit(3600.0))
    return (opened_tickets(tickets).join(last, "ticket_id", "left")
            .select("user_id", month_label("created_at").alias("month"), hours.alias("_hours"))
            .groupBy("user_id", "month")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count("_hours").alias("resolved"),
                 F.avg("_hours").alias("mean_hours"), F.max("_hours").alias("longest_hours")))
