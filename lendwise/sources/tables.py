"""Readers for the lending tables and small scan helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.sources.schemas import SCHEMAS, schema_of


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one Parquet table under ``root`` with its declared schema.

    Column pruning and filters written later reach the Parquet scan, so a
    job that needs two columns reads two columns.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(root, table))


#: Stands for an unquoted empty field while a file is parsed, to tell it from a quoted empty text.
_MISSING = "\0missing\0"


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load headed, comma-separated files of a lending table: one file or a folder of them.

    The declared schema is enforced: a header that does not match it, or a
    value that does not parse, fails the read instead of producing NULLs.
    An empty field is NULL and a quoted one the empty text; quoted texts keep
    line breaks, doubled quotes and surrounding spaces. As texts can hold line
    breaks, one file is read by one task: deliver large tables in many files.
    """
    return (spark.read.schema(schema_of(table))
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", _MISSING)
            .option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def import_csv_tables(spark: SparkSession, source: str, target: str, tables: list[str] | None = None) -> str:
    """Convert ``<table>.csv`` files under ``source`` to Parquet tables in the new folder ``target``.

    Every report runs on the folder returned. By default all lending tables found are converted.
    """
    for table in tables or SCHEMAS:
        try:
            rows = read_csv_table(spark, f"{source.rstrip('/')}/{table}.csv", table)
        except AnalysisException as missing:
            if tables or missing.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        rows.write.mode("errorifexists").parquet(table_path(target, table))
    return target


def preview_rows(df: DataFrame, cols: list[str], key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a top-k, not a full sort."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n).select(*cols)


@dataclass
class LendingTables:
    """Lazily opened tables under one folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)
