"""Labels derived from the full repayment history. Each table is a single aggregation of the silver ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import struct_of
from lendmart.labels.rule import (
    LABEL_KEY,
    STANDARD_RULE,
    DefaultRule,
    in_arrears,
    is_application,
    tenure_of,
)
from lendmart.operators.reshape import create_literal_df, union_tables


def summarize_loans(loans: DataFrame, rule: DefaultRule = STANDARD_RULE) -> DataFrame:
    """Return one row per label key with its repayment metrics, default flag and whether it has an application."""
    max_overdue = F.max("overdue_amt")
    overdue_count = F.count_if(in_arrears())
    return loans.groupBy(LABEL_KEY).agg(
        max_overdue.alias("max_overdue"),
        F.sum("overdue_amt").alias("total_overdue"),
        F.max("installment_num").alias("max_installment"),
        overdue_count.alias("num_overdue_payments"),
        (F.count_if(is_application()) > 0).alias("has_application"),
        rule.holds(max_overdue, overdue_count).cast("int").alias("default_flag"),
    )


def label_rows(summary: DataFrame) -> DataFrame:
    """Select the label store columns. A customer's same-day loans are not deduplicated, even if their rows match."""
    return summary.select("customer_id", "loan_start_date", "default_flag")


def label_by_horizon(
    loans: DataFrame,
    horizons: Sequence[int] = (3, 6, 12),
    rule: DefaultRule = STANDARD_RULE,
) -> DataFrame:
    """Apply the rule to the installments up to each horizon, so that loans of different ages are comparable.

    A loan is mature once it reaches the horizon or its own tenure. Until then it cannot be labeled as non-default, so
    its flag is 1 or null.
    """
    installment = F.col("installment_num")
    tenure = tenure_of(loans)

    def build_outcome(horizon: int) -> Column:
        observed = installment.between(0, horizon)
        arrears = F.when(observed, F.col("overdue_amt"))
        mature = F.count_if(installment >= F.least(tenure, F.lit(horizon))) > 0
        flag = F.when(rule.holds(F.max(arrears), F.count_if(arrears > 0)), 1).when(
            mature, 0
        )
        return struct_of(
            horizon=F.lit(horizon),
            observed_rows=F.count_if(observed),
            mature=mature,
            default_flag=flag,
        )

    outcomes = loans.groupBy(LABEL_KEY).agg(
        F.array(*map(build_outcome, horizons)).alias("outcomes")
    )
    return outcomes.select(*LABEL_KEY, F.inline("outcomes"))


def sweep_thresholds(
    summary: DataFrame,
    percents: Sequence[int] = (5, 10, 20, 30),
    payment_counts: Sequence[int] = (1, 2, 3, 4, 6),
) -> DataFrame:
    """For each threshold pair, compute the default rate and count the labels that differ from the summary."""
    # Add a placeholder row with a null label so every threshold pair is reported even when there are no loans.
    grid_df = (
        union_tables(
            [
                summary,
                create_literal_df(summary.sparkSession, [[None]], "default_flag int"),
            ]
        )
        .withColumn("overdue_percent", F.explode(F.lit(list(percents))))
        .withColumn("min_overdue_payments", F.explode(F.lit(list(payment_counts))))
    )
    rule = DefaultRule(F.col("overdue_percent") / 100, F.col("min_overdue_payments"))
    is_default = rule.holds("max_overdue", "num_overdue_payments")
    was_default = F.col("default_flag") == 1
    return grid_df.groupBy("overdue_percent", "min_overdue_payments").agg(
        F.count("default_flag").alias("label_rows"),
        F.count_if(is_default).alias("default_count"),
        F.try_divide(F.count_if(is_default), F.count("default_flag")).alias(
            "default_rate"
        ),
        F.count_if(is_default & ~was_default).alias("newly_flagged"),
        F.count_if(was_default & ~is_default).alias("newly_cleared"),
    )
