"""Working storage in the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lendmart.sources.files import TempFolder
from lendmart.sources.tables import StoredTable

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="lendmart-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/lendmart/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A scratch directory for intermediate tables, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = TempFolder(spark, new_temp_path(spark, "transient"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> StoredTable:
        """Write the rows to Parquet to compute them once and truncate their lineage.

        Unlike a cache, the stored copy survives executor loss, and Spark plans downstream joins from its actual size.
        """
        path = self.new_path()
        rows.write.parquet(path)
        return StoredTable(rows.sparkSession, path, rows.schema)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the rows to the scratch directory and read them back."""
        return self.store(rows).read()


def write_temp_table(rows: DataFrame) -> StoredTable:
    """Write a temporary table that is kept until the application exits, so results can still read from it."""
    return Scratch(rows.sparkSession).store(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a temporary table that is kept until the application exits, and read them back."""
    return write_temp_table(rows).read()
