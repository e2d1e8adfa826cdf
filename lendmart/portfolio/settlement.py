"""FIFO payment allocation: payments settle the oldest installments first."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import struct_of
from lendmart.periods import REPORTING_DATE

MAX_VALID_AMOUNT = 1e12


def _to_cents(amount_col: str) -> Column:
    """Convert an amount to integer cents. Null, negative and implausibly large amounts become zero."""
    return F.when(
        F.col(amount_col).between(0, MAX_VALID_AMOUNT),
        F.round(F.col(amount_col) * 100).cast("bigint"),
    ).otherwise(0)


def allocate_payments(loans: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Compute the settlement date, unpaid amount and days past due for each installment.

    Each loan's cumulative due and paid amounts are sorted together, which avoids joining installments to payments.
    An installment is settled by the earliest payment whose running total reaches its cumulative amount due.
    Overpayments carry forward to later installments.
    """
    loan_window = Window.partitionBy("loan_id")
    running_window = loan_window.orderBy("snapshot_date")
    due_cents = _to_cents("due_amt")
    paid_cents = _to_cents("paid_amt")
    running_totals = F.array(
        struct_of(level=F.sum(due_cents).over(running_window), due_cents=due_cents),
        struct_of(level=F.sum(paid_cents).over(running_window), due_cents=F.lit(None)),
    )
    covered_on = F.min(F.when(F.isnull("due_cents"), F.col("due_date"))).over(
        loan_window.orderBy(F.desc("level"))
    )
    settled_date = F.when(
        F.isnotnull("covered_on"), F.greatest("covered_on", "due_date")
    )
    return (
        loans.filter(F.isnotnull("loan_id") & (F.col("snapshot_date") <= as_of))
        .withColumns(
            {"marks": running_totals, "all_paid": F.sum(paid_cents).over(loan_window)}
        )
        .select(
            "loan_id",
            F.col("snapshot_date").alias("due_date"),
            "all_paid",
            F.inline("marks"),
        )
        .withColumn("covered_on", covered_on)
        .filter("due_cents > 0")
        .select(
            "loan_id",
            "due_date",
            "due_cents",
            settled_date.alias("settled_date"),
            F.expr("least(due_cents, greatest(level - all_paid, 0)) AS unpaid_cents"),
            F.datediff(F.coalesce(settled_date, F.lit(as_of)), "due_date").alias(
                "days_past_due"
            ),
        )
    )
