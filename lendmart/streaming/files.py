"""Streaming ingestion of inbound CSV files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import SOURCES
from lendmart.inbound.records import STATUS_OK, map_fields_by_header, with_status
from lendmart.operators.reshape import union_tables, union_named_tables
from lendmart.parallel import map_concurrently
from lendmart.sources.batches import append_batch, read_batches
from lendmart.sources.tables import write_table
from lendmart.sources.workspace import Scratch
from lendmart.streaming.job import StreamJob

_UNUSABLE_FILES_TABLE = "unusable_files"


class FileLandingStream(StreamJob):
    """Appends the records of each valid file to ``bronze/<source>`` as raw text, exactly once.

    Files that fail header validation are quarantined in full in ``unusable_files`` with their status. Every file is
    recorded in ``file_log``.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize partitioned by destination, so each file is classified once and only one writer reads its content.
        destination = F.when(
            F.col("status") == STATUS_OK, F.col("source_name")
        ).otherwise(_UNUSABLE_FILES_TABLE)
        with Scratch(self.spark) as scratch:
            classified_df = with_status(batch_df).withColumn("destination", destination)
            self._land(
                write_table(classified_df, scratch.new_path(), ["destination"]).read(),
                batch_id,
            )

    def _land(self, classified_df: DataFrame, batch_id: int) -> None:
        def filter_by_destination(destination: str) -> DataFrame:
            return classified_df.filter(F.col("destination") == destination)

        derived_columns = ("header", "lower_names", "destination")
        outputs = {
            "file_log": classified_df.drop("content", *derived_columns),
            _UNUSABLE_FILES_TABLE: filter_by_destination(_UNUSABLE_FILES_TABLE).drop(
                *derived_columns
            ),
        }
        for source in SOURCES:
            records_df = map_fields_by_header(
                filter_by_destination(source.name), source.columns
            )
            outputs[f"bronze/{source.name}"] = records_df.selectExpr(
                "file_id", "record_no", *source.columns
            )

        def append_output(table_name: str) -> None:
            append_batch(outputs[table_name], f"{self.folder}/{table_name}", batch_id)

        map_concurrently(self.spark, append_output, outputs)

    def read(self) -> DataFrame:
        """Return counts of files, ingested records and distinct customers by source and status."""
        bronze_tables = {
            source.name: self._stored(
                f"bronze/{source.name}", "record_no", "customer_id"
            )
            for source in SOURCES
        }
        records_df = union_named_tables(bronze_tables, "source_name").withColumn(
            "status", F.lit(STATUS_OK)
        )
        combined_df = union_tables(
            [self._stored("file_log", "source_name", "status", "file_id"), records_df]
        )
        return combined_df.groupBy("source_name", "status").agg(
            F.count("file_id").alias("file_count"),
            F.count("record_no").alias("landed_rows"),
            F.count_distinct("customer_id").alias("customer_count"),
        )

    def _stored(self, table_name: str, *columns: str) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/{table_name}").select(*columns)
