"""Streaming feature enrichment for incoming loan applications."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import LOANS
from lendmart.cleaning.steps import clean_records
from lendmart.features.lookup import applications, attach_features
from lendmart.features.views import APPLICATION_KEY, build_feature_views
from lendmart.operators.changes import among
from lendmart.privacy import assert_no_personal_data
from lendmart.sources.batches import should_compact
from lendmart.sources.partitioned import PartitionedTable, Partitioning
from lendmart.sources.workspace import Scratch
from lendmart.streaming.job import StreamJob

_MONTHLY_PARTITIONING = Partitioning.by_month("start_month", "loan_start_date")


class ApplicationFeatureStream(StreamJob):
    """Appends each application once, enriched with features from the customer silver tables.

    Output is never retracted, so a ledger row emits its application even if it is corrected later. Duplicates can
    arrive at any time and would require an unbounded state store, so each batch is deduplicated against the table's
    matching monthly partitions. The silver tables are reloaded for every batch, so they can be rebuilt in between.
    """

    def __init__(
        self,
        raw_loans_df: DataFrame,
        folder: str,
        open_silver: Callable[[], Mapping[str, DataFrame]],
    ):
        super().__init__(raw_loans_df, folder)
        self.open_silver = open_silver
        self.table = PartitionedTable(
            self.spark,
            f"{folder}/application_features",
            APPLICATION_KEY,
            _MONTHLY_PARTITIONING,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            applications_df = scratch.materialize(
                applications(clean_records(batch_df, LOANS), "loan_start_date")
            )
            self.table.append(self.to_emit(applications_df))
            if should_compact(batch_id):
                self.table.compact(_MONTHLY_PARTITIONING.touched_by(applications_df))

    def to_emit(self, applications_df: DataFrame) -> DataFrame:
        """Return the materialized applications that are not yet in the table, with their features attached."""
        agg_exprs = F.collect_set(_MONTHLY_PARTITIONING.folder_value()), F.max(
            "loan_start_date"
        )
        months, cutoff = (
            _MONTHLY_PARTITIONING.added_to(applications_df).agg(*agg_exprs).first()
        )
        customers_df = applications_df.select("customer_id").distinct()
        in_range = F.col("snapshot_date") <= F.lit(cutoff)
        silver_tables = {
            name: among(df.filter(in_range), customers_df)
            for name, df in self.open_silver().items()
        }
        if self.table.exists():
            applications_df = applications_df.join(
                self.table.read(months), APPLICATION_KEY, "left_anti"
            )
        enriched_df = attach_features(
            applications_df, build_feature_views(silver_tables)
        )
        assert_no_personal_data(enriched_df.columns)
        return enriched_df

    def read(self) -> DataFrame:
        return self.table.read()
