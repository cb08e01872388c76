"""Named views that other jobs read by name.

A view over a DataFrame would pin the file listing taken when it was
created. These views are defined by SQL text over the table folders, with
the declared column types, so every query of a view lists and reads the
tables as they are at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.sources.schemas import schema_of
from lendwise.sources.tables import table_path


def _live_table(data_dir: str, table: str) -> str:
    """SQL that reads ``table`` under ``data_dir`` with its declared types."""
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema_of(table).fields)
    path = table_path(data_dir, table).replace("`", "``")
    return f"SELECT {cols} FROM parquet.`{path}`"


LATEST_TRANSACTIONS_VIEW = "latest_transactions"


def publish_latest_transactions_view(spark: SparkSession, data_dir: str,
                                     name: str = LATEST_TRANSACTIONS_VIEW) -> DataFrame:
    """Publish each user's newest transaction beside the current balance as view ``name`` of the catalog.

    Newest means the latest date, then the higher id, then the larger
    amount. The view is defined over the live tables: querying it again
    after the tables change returns the new state. Every session of the
    application finds it by name; other applications do so where they
    share a metastore.
    """
    spark.sql(f"""
        CREATE OR REPLACE VIEW `{name}` AS
        WITH last AS (
            SELECT user_id, max(struct(transaction_date, transaction_id, amount)) AS pick
            FROM ({_live_table(data_dir, "account_transactions")})
            WHERE user_id IS NOT NULL
            GROUP BY user_id)
        SELECT u.user_id, concat(u.first_name, ' ', u.last_name) AS full_name,
               last.pick.amount AS last_transaction_amount, last.pick.transaction_date AS transaction_date,
               u.account_balance, CAST(1 AS INT) AS row_num
        FROM last JOIN ({_live_table(data_dir, "users")}) u ON u.user_id = last.user_id""")
    return spark.table(name)


def publish_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_latest_transactions_view(spark, data_dir)
