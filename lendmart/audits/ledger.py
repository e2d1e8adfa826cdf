"""Audits of the silver ledger. It has one row per loan and day, so the date range bounds each window partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.catalog import LOANS
from lendmart.functions.columns import all_of
from lendmart.functions.numbers import is_finite, sum_or_zero

MAX_INSTALLMENT_NUM = 600
AMOUNT_TOLERANCE = 0.005


def find_loan_integrity_issues(loans: DataFrame) -> DataFrame:
    """Find loans with multiple labels, no application, or invalid, missing or duplicate installments.

    The window and both aggregations share a single shuffle on ``loan_id``.
    """
    installment_num = F.col("installment_num")
    installment = F.col("installment")
    is_valid = installment_num.between(0, MAX_INSTALLMENT_NUM) & (
        installment_num == F.rint(installment_num)
    )
    label_window = Window.partitionBy("loan_id").orderBy(
        "customer_id", "loan_start_date", "loan_amt"
    )
    installments = (
        loans.filter("loan_id IS NOT NULL")
        .withColumn("label_no", F.dense_rank().over(label_window))
        .groupBy(
            "loan_id",
            F.when(is_valid, installment_num.cast("int")).alias("installment"),
        )
        .agg(F.count("*").alias("row_count"), F.max("label_no").alias("label_no"))
    )
    loan_stats = installments.groupBy("loan_id").agg(
        F.max("label_no").cast("bigint").alias("label_rows"),
        sum_or_zero("row_count", where=installment.isNull()).alias("invalid_rows"),
        (F.count_if(installment == 0) > 0).alias("has_application"),
        (F.zeroifnull(F.max(installment)) - F.count_if(installment > 0)).alias(
            "missing_installments"
        ),
        F.count_if(installment.isNotNull() & (F.col("row_count") > 1)).alias(
            "repeated_installments"
        ),
    )
    return loan_stats.filter(
        "label_rows > 1 OR NOT has_application OR invalid_rows + missing_installments + repeated_installments > 0"
    )


def find_ledger_discrepancies(loans: DataFrame) -> DataFrame:
    """Find installments whose balance or arrears do not reconcile, to the cent, with the immediately preceding one."""
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")

    def previous(name: str) -> Column:
        return F.lag(name).over(loan_window)

    discrepancies = {
        "balance_gap": F.col("balance") - previous("balance") + F.col("paid_amt"),
        "overdue_gap": F.col("overdue_amt")
        - previous("overdue_amt")
        - F.col("due_amt")
        + F.col("paid_amt"),
    }
    is_consecutive = F.col("installment_num") == previous("installment_num") + 1
    return (
        loans.dropna(subset=LOANS.key)
        .withColumns(
            {
                "follows": is_consecutive,
                "previous_date": previous("snapshot_date"),
                **discrepancies,
            }
        )
        .filter(
            F.col("follows")
            & all_of(map(is_finite, ["installment_num", *discrepancies]))
        )
        .filter(F.greatest(*map(F.abs, discrepancies)) > AMOUNT_TOLERANCE)
        .select(
            *LOANS.key,
            "installment_num",
            "previous_date",
            *(F.round(name, 2).alias(name) for name in discrepancies)
        )
    )
