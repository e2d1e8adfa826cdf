"""Shared components for streaming jobs: the landing zone reader and a base class with checkpointing."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendmart.catalog import INBOUND_FILES_SCHEMA, Source


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, with one subdirectory per raw source and one for ``inbound_files``.

    ``files_per_batch`` caps the micro-batch size, so a backlog is spread over several batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def raw(self, source: Source) -> DataFrame:
        """Return a streaming DataFrame of a source's raw records."""
        return self._stream(source.name, source.raw_schema)

    def inbound_files(self) -> DataFrame:
        """Return a streaming DataFrame of the CSV files sent by branches, one file per row."""
        return self._stream("inbound_files", INBOUND_FILES_SCHEMA)

    def _stream(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.folder}/{name}", recursiveFileLookup=True)


class StreamJob(ABC):
    """A streaming job that maintains tables under ``folder``. A new job on the same path resumes from its checkpoint.

    Spark recomputes a micro-batch, with all its columns, on every use. Jobs that use a batch more than once therefore
    take the raw stream and clean it inside ``process``, where each use parses only the columns it needs.
    """

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a restart, the last batch may be reapplied in whole or in part."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of the batches processed so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``. If None, process available files and stop."""
        writer = self.stream.writeStream.foreachBatch(self.process)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()
