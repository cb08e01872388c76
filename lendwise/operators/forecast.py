"""Which loans will not be repaid in time, judged by their first months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import as_date, end_date
from lendwise.operators.ledger import distinct_loans

#: Days after the start of a loan whose repayments a forecast may use.
WATCHED_DAYS = 90
FEATURES = ["share_paid", "pace", "pace_to_plan", "instalments", "days_quiet", "largest_share", "term_months"]


def early_behaviour(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per usable loan with what was known of it after WATCHED_DAYS days, and ``_missing``, its debt at the end.

    Usable loans have one row, an amount above 0, a term and a start date. ``pace`` is the money received over what
    equal monthly instalments would have brought by then; ``pace_to_plan`` stops at 1. Repayments from the last watched
    day on enter ``_missing`` alone.
    """
    single = (distinct_loans(loans).groupBy("loan_id").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct("amount", "term_months", "start_date")).alias("_loan"))
              .where("_n = 1").select("loan_id", "_loan.*")
              .where((F.col("amount") > 0) & F.col("term_months").isNotNull() & F.col("start_date").isNotNull())
              .withColumn("end_date", end_date()))
    received = repayments.where(F.col("amount").isNotNull()).select("loan_id", F.col("amount").alias("_paid"), "repayment_date")
    age = F.datediff("repayment_date", "start_date")
    early = F.when(age < WATCHED_DAYS, F.col("_paid"))
    by_end = F.when(F.col("repayment_date") <= F.col("end_date"), F.col("_paid"))
    amount = F.col("amount").cast("double")
    totals = single.join(received, "loan_id", "left").groupBy(*single.columns).agg(
        F.coalesce(F.sum(early), F.lit(0)).cast("double").alias("_early"), F.count(early).cast("double").alias("instalments"),
        (WATCHED_DAYS - F.coalesce(F.max(F.when(early.isNotNull(), age)), F.lit(0))).cast("double").alias("days_quiet"),
        F.coalesce(F.max(early), F.lit(0)).cast("double").alias("_largest"),
        (F.col("amount") - F.coalesce(F.sum(by_end), F.lit(0))).alias("_missing"))
    share = F.col("_early") / amount
    pace = F.least(share * F.col("term_months") * 30 / WATCHED_DAYS, F.lit(5.0))
    return totals.select("loan_id", "start_date", "end_date", "_missing", F.col("term_months").cast("double").alias("term_months"),
                         share.alias("share_paid"), pace.alias("pace"), F.least(pace, F.lit(1.0)).alias("pace_to_plan"), "instalments", "days_quiet",
                         (F.col("_largest") / amount).alias("largest_share"))


def loan_default_forecast(loans: DataFrame, repayments: DataFrame, as_of="2025-05-01", test_from="2025-01-01") -> DataFrame:
    """The chance that a loan is not repaid by the end of its term, for loans ending from ``test_from`` on.

    A logistic regression learns from the loans that ended before; Spark fits it on all of them. ``defaulted`` is the
    outcome where the term is over at ``as_of``, to test the forecast. Loans younger than WATCHED_DAYS days are left out.
    With no ended loans to learn from, every probability is a half; with one kind of outcome alone, it is that outcome.
    """
    known = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(early_behaviour(loans, repayments))
    defaulted = F.col("_missing") > 0
    ended = known.where(F.col("end_date") < as_date(test_from)).withColumn("_label", defaulted.cast("double"))
    judged = known.where((F.col("end_date") >= as_date(test_from)) & (F.date_add("start_date", WATCHED_DAYS) <= as_date(as_of)))
    outcome = F.when(F.col("end_date") < as_date(as_of), defaulted).alias("defaulted")
    if ended.isEmpty():
        return judged.select("loan_id", "end_date", outcome, F.lit(0.5).alias("default_probability"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chances", regParam=0.001, maxIter=50).fit(ended)
    return model.transform(judged).select("loan_id", "end_date", outcome, vector_to_array("_chances")[1].alias("default_probability"))
