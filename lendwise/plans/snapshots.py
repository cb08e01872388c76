"""Cleaning jobs that store their result as a new snapshot.

A snapshot is always derived from the untouched input table and written
to a fresh folder, so running a job twice never cleans a cleaned table
again and never writes over what it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.cleaning import clean_user_contacts, normalize_ticket_status
from lendwise.plans import tables
from lendwise.session import shared_dir
from lendwise.sources import LendingTables, write_snapshot
from lendwise.sources.tables import table_path


def store_snapshot(spark: SparkSession, df: DataFrame, job: str, source: str) -> str:
    """Write ``df`` as a new committed version of ``job`` for ``source``; return its path."""
    base = f"{shared_dir(spark)}/{job}/{tables.fingerprint(source)}"
    version = tables.new_version()
    path = write_snapshot(df, f"{base}/{version}", source_paths=[source])
    tables.commit(spark, base, version, {"snapshot": path})
    return path


def clean_user_contacts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned users (3-3-4 phones, ZIP split off, empty extension) as a stored snapshot."""
    source = table_path(data_dir, "users")
    cleaned = clean_user_contacts(LendingTables(spark, data_dir).users)
    return spark.read.parquet(store_snapshot(spark, cleaned, "clean_user_contacts", source))


def normalize_ticket_statuses_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with capitalised statuses as a stored snapshot."""
    source = table_path(data_dir, "support_tickets")
    cleaned = normalize_ticket_status(LendingTables(spark, data_dir).support_tickets)
    return spark.read.parquet(store_snapshot(spark, cleaned, "normalize_ticket_statuses", source))
