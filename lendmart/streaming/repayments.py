"""Weekly repayment totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import LOANS
from lendmart.cleaning.steps import clean_records, deduplicate_records
from lendmart.functions.numbers import sum_or_zero
from lendmart.labels.rule import in_arrears
from lendmart.operators.reshape import union_tables
from lendmart.parallel import run_concurrently
from lendmart.sources.batches import RecordLog
from lendmart.sources.partitioned import PartitionedTable, Partitioning
from lendmart.streaming.job import StreamJob

LATE_AFTER_DAYS = 30

# Partitioning by the month in which the week starts keeps every week within one partition.
_MONTHLY_PARTITIONING = Partitioning.by_month("week_month", "week_start")


def weekly_totals(on_time_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Aggregate on-time ledger rows by week and count each week's distinct late records."""
    combined_df = union_tables(
        [
            on_time_df,
            late_df.select("week_start", F.col("record_id").alias("late_record_id")),
        ]
    )
    return combined_df.groupBy("week_start").agg(
        F.count("record_id").alias("installments"),
        F.count_if(in_arrears()).alias("overdue_installments"),
        F.round(sum_or_zero("due_amt"), 2).alias("due_total"),
        F.round(sum_or_zero("paid_amt"), 2).alias("paid_total"),
        F.count("late_record_id").alias("late_records"),
    )


class WeeklyRepaymentStream(StreamJob):
    """Maintains ``weekly_totals`` of due, paid and overdue installments, and routes late data to ``late_records``.

    Lateness is based on each record's load date rather than a watermark, so it does not depend on batching. A
    correction replaces the earlier version of its row, so all weeks in an affected month are recomputed.
    """

    def __init__(
        self,
        raw_loans_df: DataFrame,
        folder: str,
        late_after_days: int = LATE_AFTER_DAYS,
    ):
        super().__init__(raw_loans_df, folder)
        self.is_late = F.datediff("load_date", "snapshot_date") > late_after_days
        self.punctual = RecordLog(
            f"{folder}/records",
            partial(deduplicate_records, source=LOANS),
            [_MONTHLY_PARTITIONING.column],
        )
        self.late = PartitionedTable(
            self.spark, f"{folder}/late_records", ["record_id"], _MONTHLY_PARTITIONING
        )
        self.totals = PartitionedTable(
            self.spark, f"{folder}/weekly_totals", ["week_start"], _MONTHLY_PARTITIONING
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = clean_records(batch_df, LOANS).dropna(subset=LOANS.key)
        records_df = valid_df.withColumn("week_start", F.trunc("snapshot_date", "week"))
        amounts_df = records_df.filter(~self.is_late).select(
            *LOANS.key, "week_start", "due_amt", "paid_amt", "overdue_amt", "record_id"
        )
        months, on_time_log, _ = run_concurrently(
            self.spark,
            lambda: _MONTHLY_PARTITIONING.touched_by(records_df),
            lambda: self.punctual.add(
                _MONTHLY_PARTITIONING.added_to(amounts_df), batch_id
            ),
            lambda: self.late.upsert(records_df.filter(self.is_late), ["record_id"]),
        )
        on_time_df = on_time_log.current(
            lambda df: df.filter(_MONTHLY_PARTITIONING.among(months))
        )
        self.totals.replace_partitions(
            weekly_totals(on_time_df, self.late.read(months))
        )

    def read(self) -> DataFrame:
        return self.totals.read()
