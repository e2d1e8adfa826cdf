"""Month-end snapshots of the open loan book."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import index_range, month_index, month_start
from lendmart.functions.numbers import safe_divide, sum_or_zero
from lendmart.labels.rule import in_arrears
from lendmart.operators.reshape import union_tables
from lendmart.periods import HISTORY_START, REPORTING_DATE


def book_at_month_ends(
    loans: DataFrame,
    first_month: date = HISTORY_START,
    last_month: date = REPORTING_DATE,
) -> DataFrame:
    """Summarize open loans, borrowers, balances and arrears at each month end, including months with no open loans.

    Each ledger row is forward-filled across month ends until the loan's next row.
    """
    first_idx, last_idx, snapshot_idx = (
        month_index(day)
        for day in (F.lit(first_month), F.lit(last_month), "snapshot_date")
    )
    next_idx = F.lead(snapshot_idx).over(
        Window.partitionBy("loan_id").orderBy("snapshot_date")
    )
    open_loans = (
        loans.filter(
            F.isnotnull("loan_id")
            & (F.col("snapshot_date") <= F.last_day(F.lit(last_month)))
        )
        .withColumns(
            {
                "from_month": F.greatest(snapshot_idx, first_idx),
                "to_month": F.coalesce(next_idx - 1, last_idx),
            }
        )
        .filter("balance > 0")
        .withColumn("month", F.explode(index_range("from_month", "to_month")))
    )
    by_borrower = open_loans.groupBy("month", "customer_id").agg(
        F.count("*").alias("loans"),
        F.sum("balance").alias("balance"),
        F.sum("overdue_amt").alias("overdue"),
        sum_or_zero("balance", where=in_arrears()).alias("at_risk"),
    )
    month_spine = loans.sparkSession.tvf.explode(index_range(first_idx, last_idx)).toDF(
        "month"
    )
    return (
        union_tables([by_borrower, month_spine])
        .groupBy(F.last_day(month_start("month")).alias("month_end"))
        .agg(
            sum_or_zero("loans").alias("open_loans"),
            F.count("customer_id").alias("borrowers"),
            sum_or_zero("balance").alias("total_balance"),
            sum_or_zero("overdue").alias("total_overdue"),
            sum_or_zero("at_risk").alias("balance_at_risk"),
        )
        .withColumn("at_risk_share", safe_divide("balance_at_risk", "total_balance"))
    )
