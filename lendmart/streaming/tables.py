"""Streaming jobs that keep silver and gold tables consistent with a batch run over all records received so far."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import FINANCIALS, Source
from lendmart.cleaning.steps import clean_records
from lendmart.features.profiles import filter_as_of
from lendmart.features.views import SNAPSHOT_KEY, with_features
from lendmart.functions.columns import quote_all
from lendmart.incremental.derivations import Derivation
from lendmart.incremental.gold import GoldTable
from lendmart.incremental.silver import SilverTable
from lendmart.operators.reshape import union_named_tables
from lendmart.periods import REPORTING_DATE
from lendmart.sources.partitioned import PartitionedTable, Partitioning
from lendmart.streaming.job import StreamJob

SERVING_BUCKETS = 128


class SilverStream(StreamJob):
    """Maintains a source's silver table from a stream of its raw records."""

    def __init__(self, raw_df: DataFrame, folder: str, source: Source):
        super().__init__(raw_df, folder)
        self.table = SilverTable(self.spark, f"{folder}/silver/{source.name}", source)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(clean_records(batch_df, self.table.source))

    def read(self) -> DataFrame:
        return self.table.read()


class GoldStream(StreamJob):
    """Maintains a gold table from one stream of raw records per source.

    The streams are unioned, so they share one checkpoint and no two batches write to the table concurrently. A
    correction can update or retract any earlier row, which a stream-stream join could not do.
    """

    def __init__(
        self, raw_streams: Mapping[str, DataFrame], folder: str, derivation: Derivation
    ):
        self.columns = {
            source: quote_all(raw_streams[source.name].columns)
            for source in derivation.sources
        }
        super().__init__(
            union_named_tables(
                {source.name: raw_streams[source.name] for source in self.columns},
                "_source",
            ),
            folder,
        )
        self.table = GoldTable(self.spark, folder, derivation)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records_by_source = {
            source.name: clean_records(
                batch_df.filter(F.col("_source") == source.name).selectExpr(*columns),
                source,
            )
            for source, columns in self.columns.items()
        }
        self.table.apply(records_by_source, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestReportStream(StreamJob):
    """Maintains each customer's latest cleaned credit report and ratios, hash-partitioned by customer for serving.

    A batch rewrites only the buckets in which it replaces a report, so set ``buckets`` well above the number of
    customers in a typical batch. The bucket count is stored with the table, and restarting with a different one fails.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        folder: str,
        as_of: date = REPORTING_DATE,
        buckets: int = SERVING_BUCKETS,
    ):
        super().__init__(raw_df, folder)
        self.as_of = as_of
        partitioning = Partitioning.by_hash("bucket", "customer_id", buckets)
        self.table = PartitionedTable(
            self.spark, f"{folder}/latest_financials", ["customer_id"], partitioning
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df, feature_names = with_features(
            filter_as_of(clean_records(batch_df, FINANCIALS), self.as_of), FINANCIALS
        )
        serving_df = reports_df.selectExpr(
            *SNAPSHOT_KEY, "record_id", *quote_all(feature_names)
        )
        self.table.upsert(serving_df, ["snapshot_date", "record_id"])

    def read(self) -> DataFrame:
        return self.table.read()
