"""Data-quality audits: generic checks that return rows to inspect and change nothing."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions import as_timestamp

DEFAULT_NOW = dt.datetime(2025, 5, 1, 0, 0, 0)

SCHEMA_LISTING = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns and declared types of each table, from the schema alone (reads no rows)."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_LISTING)


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, rows, NULLs, distinct values and, for texts, characters.

    Every column is read and its equal values are counted apart from the others, so a task holds values of one column only.
    """
    def profile(field: T.StructField) -> DataFrame:
        text = isinstance(field.dataType, T.StringType)
        rows, none = F.col("_rows"), F.lit(0)
        return df.groupBy(F.col(field.name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).agg(
            F.coalesce(F.sum(rows), none).alias("rows"), F.coalesce(F.sum(F.when(F.isnull("_value"), rows)), none).alias("nulls"),
            F.count("_value").alias("distinct_values"),
            (F.coalesce(F.sum(F.length("_value") * rows), none) if text else F.lit(None)).cast("bigint").alias("characters")).select(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            "rows", "nulls", "distinct_values", "characters")
    return reduce(DataFrame.unionByName, map(profile, df.schema.fields))


def completeness(df: DataFrame, cols: dict[str, str], total_name: str = "total_rows") -> DataFrame:
    """Row count and non-NULL counts, one output column per entry of ``cols`` (column -> name)."""
    return df.agg(F.count(F.lit(1)).alias(total_name), *[F.count(c).alias(n) for c, n in cols.items()])


def nonpositive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is zero or negative; NULLs are not reported."""
    return df.where(F.col(col) <= 0)


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct lower-cased values of ``col``, NULL included."""
    return df.select(F.lower(col).alias(col)).distinct()


def blank_values(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or exactly empty (no trimming)."""
    return df.where(F.col(col).isNull() | (F.col(col) == ""))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on more than one row, with their number of rows (NULL is a value)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` is NULL or matches no parent row; child columns only."""
    return child.join(parent.select(key).where(F.col(key).isNotNull()), key, "left_anti").select(*child.columns)


def future_dated(df: DataFrame, col: str, now=DEFAULT_NOW) -> DataFrame:
    """Rows stamped strictly after ``now``."""
    return df.where(F.col(col) > as_timestamp(now))


def audit_flags(df: DataFrame, users: DataFrame | None, id_col: str, now=DEFAULT_NOW,
                amount: bool = True, dated: str | None = None, blank: str | None = None) -> DataFrame:
    """``df`` with one boolean column per row-level check (``chk_<name>``)."""
    out = df
    if users is not None:
        known = users.select(F.col("user_id").alias("_known")).where(F.col("_known").isNotNull())
        out = out.join(known, out["user_id"] == known["_known"], "left")
        out = out.withColumn("chk_orphan_user", F.col("_known").isNull()).drop("_known")
        out = out.withColumn("chk_null_user_id", F.col("user_id").isNull())
    if amount:
        out = out.withColumn("chk_null_amount", F.col("amount").isNull())
        out = out.withColumn("chk_nonpositive_amount", F.coalesce(F.col("amount") <= 0, F.lit(False)))
    if dated:
        out = out.withColumn("chk_future_dated",
                             F.coalesce(F.col(dated) > as_timestamp(now), F.lit(False)))
    if blank:
        out = out.withColumn("chk_blank_issue", F.col(blank).isNull() | (F.col(blank) == ""))
    return out
