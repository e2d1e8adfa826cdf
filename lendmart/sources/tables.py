"""Parquet tables written with a full overwrite."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendmart.functions.columns import quote_all
from lendmart.sources.files import folder_size, find_unmatched_name

log = logging.getLogger(__name__)

# Data files, markers, checksums and partition directories.
_TABLE_FILE_GLOB = "{part-*,_*,.*,*=*}"


@dataclass(frozen=True)
class StoredTable:
    """A fully written Parquet table. Keeping its schema avoids a schema inference job on every read."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table with all columns, including partition columns, in their original order."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df
            if df.columns == self.schema.names
            else df.selectExpr(*quote_all(self.schema.names))
        )

    @cached_property
    def row_count(self) -> int:
        """The row count, read from the Parquet footers.

        An ``Observation`` on the write would avoid this small job, but in Spark 4.1 it leaves the session unable to
        serialise fitted MLlib classifiers, and training one is the usual next step.
        """
        return self.read().count()

    @cached_property
    def size_in_bytes(self) -> int:
        """The total file size, computed without running a Spark job."""
        return folder_size(self.spark, self.path)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, while still splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _assert_table_folder(spark: SparkSession, path: str) -> None:
    if name := find_unmatched_name(spark, path, _TABLE_FILE_GLOB):
        raise FileExistsError(
            f"{path} will not be replaced: {name} is no part of a table"
        )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = "zstd",
) -> StoredTable:
    """Overwrite the whole table at ``path``, regardless of the session's partition overwrite mode.

    Spark would delete the contents of a mistyped path, so a path that does not look like a table raises
    ``FileExistsError``. If ``codec`` is None, the session's compression codec is used.
    """
    _assert_table_folder(rows.sparkSession, path)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=codec,
    )
    return StoredTable(rows.sparkSession, path, rows.schema)


def log_table_size(table: StoredTable) -> StoredTable:
    """Log a table's row and column counts. Rows are only counted if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "stored %d rows of %d columns in %s",
            table.row_count,
            len(table.schema),
            table.path,
        )
    return table
