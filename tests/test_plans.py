"""Physical plans stay JVM-side, and whole-table windows only see bounded tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.plans import reports

# Their whole-table windows see few rows: distinct values of a count, value ranges, lifetimes in days, or the ten largest borrowers.
BOUNDED = {"monthly_activity_rank", "avg_transaction_rank", "ticket_rank", "top_ticket_submitters", "rfm_scores",
           "borrower_exposure_concentration", "account_silence_curve"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def whole_table_windows(plan: str) -> list[str]:
    """Windows whose definition begins with an ordering, so that they have no partition columns."""
    return re.findall(r"windowspecdefinition\([^,]*? (?:ASC|DESC) NULLS", plan)


def test_whole_table_windows_are_found(spark):
    rows = spark.range(9).withColumn("k", F.col("id") % 2)
    assert whole_table_windows(physical_plan(rows.withColumn("r", F.rank().over(Window.orderBy("id")))))
    assert not whole_table_windows(physical_plan(rows.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy("id")))))


@pytest.mark.parametrize("name", sorted(reports.__all__))
def test_plan_has_no_python_and_no_global_window_over_rows(spark, small_dir, name):
    plan = physical_plan(getattr(reports, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert name in BOUNDED or not whole_table_windows(plan), f"{name} has a window over all rows in a single task"
