"""Find when each loan first defaulted. Silver has one row per loan and day, which bounds window partition size."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.labels.rule import LABEL_KEY, STANDARD_RULE, DefaultRule, in_arrears


def _loan_date_window() -> WindowSpec:
    return Window.partitionBy(LABEL_KEY).orderBy("snapshot_date")


def mark_defaults(loans: DataFrame, rule: DefaultRule = STANDARD_RULE) -> DataFrame:
    """Add the default ``cause`` to each ledger row: amount, count, both, or null if undated or not in default."""
    has_date = F.isnotnull("snapshot_date")
    df = loans.withColumn(
        "overdue_payments_so_far",
        F.count_if(has_date & in_arrears()).over(_loan_date_window()),
    )
    by_amount = rule.by_amount("overdue_amt")
    by_count = rule.by_count("overdue_payments_so_far")
    cause = (
        F.when(by_amount & by_count, "both")
        .when(by_amount, "amount")
        .when(by_count, "count")
    )
    return df.withColumn("cause", F.when(has_date, cause)).drop(
        "overdue_payments_so_far"
    )


def first_defaults(loans: DataFrame, rule: DefaultRule = STANDARD_RULE) -> DataFrame:
    """Return each defaulted loan's earliest ledger row that meets the rule, regardless of later repayments."""
    # Only a row that counts towards the rule can trigger a default, so filter out the rest before the shuffle.
    overdue_df = loans.filter(in_arrears() | rule.by_amount("overdue_amt"))
    defaults_df = mark_defaults(overdue_df, rule).filter("cause IS NOT NULL")
    earliest_df = defaults_df.withColumn(
        "place", F.row_number().over(_loan_date_window())
    ).filter("place = 1")
    return earliest_df.select(
        *LABEL_KEY,
        F.col("snapshot_date").alias("default_date"),
        "installment_num",
        "overdue_amt",
        "cause",
        F.datediff("snapshot_date", "loan_start_date").alias("days_to_default"),
    )
