"""Trend features: borrowing velocity and changes between credit reports.

All windows run over one row per day for each customer or loan, so partition size is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.features.lookup import SPINE_KEY, applications, join_latest_snapshots
from lendmart.features.views import APPLICATION_KEY, SNAPSHOT_KEY
from lendmart.functions.numbers import finite_or_null, sum_or_zero
from lendmart.labels.rule import is_application

VELOCITY_WINDOW_DAYS = (7, 30, 365)
TREND_COLUMNS = (
    "annual_income",
    "outstanding_debt",
    "num_of_delayed_payment",
    "num_credit_inquiries",
)


def compute_borrowing_velocity(
    loans: DataFrame, window_days: Sequence[int] = VELOCITY_WINDOW_DAYS
) -> DataFrame:
    """Compute the customer's rolling loan count and total principal at each application, including its own loans.

    Non-finite amounts are ignored. A loan with several installment 0 rows counts once per customer, using the earliest.
    Rows without a loan id count individually.
    """
    loan_window = Window.partitionBy("loan_id", "customer_id").orderBy(
        "loan_start_date", F.asc_nulls_last("snapshot_date")
    )
    is_first = F.isnull("loan_id") | (F.row_number().over(loan_window) == 1)
    originations = (
        loans.filter(is_application())
        .dropna(subset=APPLICATION_KEY)
        .withColumn("is_first", is_first)
    )
    daily_totals = originations.groupBy(
        "customer_id", F.col("loan_start_date").alias("application_date")
    ).agg(
        F.count_if("is_first").alias("loans"),
        sum_or_zero(finite_or_null("loan_amt"), where=F.col("is_first")).alias(
            "principal"
        ),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day_no")
    rolling_totals = (
        F.sum(name)
        .over(customer_window.rangeBetween(1 - days, 0))
        .alias(f"{name}_{days}d")
        for days in window_days
        for name in ("loans", "principal")
    )
    days_since_last = (F.col("day_no") - F.lag("day_no").over(customer_window)).alias(
        "days_since_last_application"
    )
    return daily_totals.withColumn("day_no", F.unix_date("application_date")).select(
        *SPINE_KEY, days_since_last, *rolling_totals
    )


def compute_credit_trends(
    loans: DataFrame, financials: DataFrame, columns: Sequence[str] = TREND_COLUMNS
) -> DataFrame:
    """For each application with a credit report, compute the change in each column since the previous report.

    A change is null for a customer's first report, or if either value is null or non-finite.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")

    def compute_change(name: str) -> Column:
        value = finite_or_null(name)
        return (value - F.lag(value).over(customer_window)).alias(f"{name}_change")

    previous_date = F.lag("snapshot_date").over(customer_window).alias("previous_date")
    changes = financials.dropna(subset=SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, previous_date, *map(compute_change, columns)
    )
    return join_latest_snapshots(
        applications(loans), {"trend": changes}, "application_date"
    ).select(*SPINE_KEY, "trend.*")
