"""Arrears reports: top debtors and delinquency spells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.labels.rule import in_arrears
from lendmart.operators.dedup import latest_per_key
from lendmart.operators.runs import collapse_runs

DEFAULT_TOP_N = 20


def rank_debtors(loans: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` customers by overdue amount per month, using each loan's latest row in that month.

    Spark applies the limit within each task first, so no single task has to sort all of a month's customers.
    """
    valid_loans = loans.dropna(subset=["loan_id", "customer_id", "snapshot_date"])
    snapshots = valid_loans.withColumn(
        "snapshot_month", F.trunc("snapshot_date", "month")
    )
    rank_window = Window.partitionBy("snapshot_month").orderBy(
        F.desc("overdue_total"), "customer_id"
    )
    return (
        latest_per_key(snapshots, ["loan_id", "snapshot_month"], ["snapshot_date"])
        .filter(in_arrears())
        .groupBy("snapshot_month", "customer_id")
        .agg(
            F.round(F.sum("overdue_amt"), 2).alias("overdue_total"),
            F.count("*").alias("overdue_loans"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "snapshot_month", "place", "customer_id", "overdue_total", "overdue_loans"
        )
    )


def find_arrears_spells(loans: DataFrame) -> DataFrame:
    """Return each loan's spells of consecutive rows in arrears, with the peak overdue amount and cure date, if any."""
    flagged = loans.withColumn("in_arrears", in_arrears())
    peak_overdue = F.max("overdue_amt").alias("peak_overdue")
    runs = collapse_runs(
        flagged, "loan_id", "snapshot_date", ["in_arrears"], [peak_overdue]
    )
    return runs.filter("in_arrears").select(
        "loan_id",
        # Runs in and out of arrears alternate, so every second run is a spell.
        F.ceil(F.col("run_no") / 2).cast("int").alias("spell_no"),
        F.col("first_day").alias("first_date"),
        F.col("last_day").alias("last_date"),
        F.col("run_rows").alias("spell_rows"),
        "peak_overdue",
        F.col("next_day").alias("cured_date"),
    )
