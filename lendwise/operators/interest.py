"""Interest accrued on loans and the amount that pays them off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import as_date
from lendwise.operators.activity import DEFAULT_AS_OF, MONEY_SUM
from lendwise.operators.ledger import distinct_loans


def interest_accrual(loans: DataFrame, repayments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Principal owed, simple interest accrued and payoff amount of every loan started before ``as_of``.

    Each day accrues the principal owed that day times the yearly rate over 365. Instead of a row for each
    day, a loan's principal is charged for the whole time and each day with repayments takes off what it
    lowered the debt by, for the days that were left. Money-days are exact decimals until the last step.
    """
    end = as_date(as_of)
    daily = (repayments.where(F.col("loan_id").isNotNull() & F.col("amount").isNotNull() & (F.col("repayment_date") < end))
             .groupBy("loan_id", "repayment_date").agg(F.sum("amount").alias("_paid")))
    so_far = F.sum("_paid").over(Window.partitionBy("loan_id").orderBy("repayment_date"))
    daily = daily.withColumn("_after", so_far.cast(MONEY_SUM))

    def owed(paid: Column) -> Column:
        return F.greatest(F.col("amount") - paid, F.lit(0)).cast(MONEY_SUM)

    change = F.coalesce(owed(F.col("_after")) - owed(F.col("_after") - F.col("_paid")), F.lit(0)).cast(MONEY_SUM)
    change = F.when(F.col("_after").isNotNull(), change).otherwise(F.lit(0).cast(MONEY_SUM))
    days_left = F.datediff(end, F.greatest("repayment_date", "start_date"))
    totals = (distinct_loans(loans).where(F.col("start_date") < end).join(daily, "loan_id", "left")
              .groupBy(*loans.columns).agg(F.sum(change).alias("_change"), F.sum(change * days_left).alias("_change_days")))
    known = F.col("amount").isNotNull()
    principal = F.when(known, (owed(F.lit(0)) + F.col("_change")).cast(MONEY_SUM))
    money_days = F.when(known, owed(F.lit(0)) * F.datediff(end, "start_date") + F.col("_change_days"))
    interest = money_days.cast("double") * F.col("interest_rate").cast("double") / F.lit(36500.0)
    return totals.select("user_id", "loan_id", F.col("amount").alias("loan_amount"), principal.alias("principal_owed"),
                         interest.alias("accrued_interest"), (principal.cast("double") + interest).alias("payoff_amount"))
