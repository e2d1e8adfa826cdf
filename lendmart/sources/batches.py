"""Append-only tables partitioned by batch ID. Each batch has its own directory, so rewriting it is idempotent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendmart.functions.columns import quote_all
from lendmart.sources.tables import StoredTable, rebalance_for_write, write_table

BATCH_COLUMN = "batch_id"
BATCHES_PER_COMPACTION = 50


def should_compact(batch_id: int) -> bool:
    """Return whether this batch triggers compaction of the earlier batches."""
    return batch_id > 0 and batch_id % BATCHES_PER_COMPACTION == 0


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Append a batch to a table, overwriting any previous attempt with the same batch ID."""
    return write_table(rows, f"{path}/{BATCH_COLUMN}={batch_id}", partition_by)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written to a table by ``append_batch``."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def read_batches_until(
    spark: SparkSession, path: str, schema: StructType, last_batch: int
) -> DataFrame:
    """Read the ``schema`` columns of batches through ``last_batch``, ignoring partial writes of later batches."""
    rows = spark.read.schema(
        StructType([*schema, StructField(BATCH_COLUMN, LongType())])
    ).parquet(path)
    return rows.filter(F.col(BATCH_COLUMN) <= last_batch).selectExpr(
        *quote_all(schema.names)
    )


@dataclass(frozen=True)
class RecordLog:
    """Append-only state store for an incremental job. Write cost is proportional to the batch size.

    ``combine`` reduces rows to one per key and must give the same result on partially combined input. It is applied
    to each batch, and periodically across all batches during compaction. This bounds the number of files in the log
    and the number of rows for its hottest key.
    """

    path: str
    combine: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()

    def add(self, rows: DataFrame, batch_id: int) -> "Logged":
        """Append a batch. Batch IDs must be consecutive from 0, and only the latest batch may be retried."""
        generation_dir = self._folder_of(batch_id)
        batch = self._prepared(rows)
        if should_compact(batch_id):
            history = self._prepared(
                self.read(rows.sparkSession, batch.schema, batch_id - 1)
            )
            compacted = history.withColumn(BATCH_COLUMN, F.lit(batch_id - 1))
            write_table(compacted, generation_dir, [BATCH_COLUMN, *self.partition_by])
        return Logged(
            self,
            batch_id,
            append_batch(batch, generation_dir, batch_id, self.partition_by),
        )

    def read(
        self, spark: SparkSession, schema: StructType, last_batch: int
    ) -> DataFrame:
        """Read uncombined batches through ``last_batch``, which must be the latest batch or the one before it."""
        return read_batches_until(
            spark, self._folder_of(last_batch), schema, last_batch
        )

    def _folder_of(self, batch_id: int) -> str:
        # Compaction alternates between two directories, so its input stays intact if it is interrupted.
        return f"{self.path}/generation_{batch_id // BATCHES_PER_COMPACTION % 2}"

    def _prepared(self, rows: DataFrame) -> DataFrame:
        return rebalance_for_write(self.combine(rows), self.partition_by)


@dataclass(frozen=True)
class Logged:
    """A snapshot of a ``RecordLog`` after ``batch`` was appended."""

    log: RecordLog
    batch_id: int
    batch: StoredTable

    def earlier(self) -> DataFrame:
        """Read all batches before this one; a key may appear once per batch. Not valid for the first batch."""
        return self.log.read(self.batch.spark, self.batch.schema, self.batch_id - 1)

    def previous(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the result of ``current`` as of the previous batch. Not valid for the first batch."""
        return self.log.combine(key_filter(self.earlier()))

    def current(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Combine all batches. ``key_filter`` first keeps or drops whole keys, so only matching rows are shuffled."""
        rows = key_filter(
            self.log.read(self.batch.spark, self.batch.schema, self.batch_id)
        )
        return self.log.combine(rows) if self.batch_id > 0 else rows
