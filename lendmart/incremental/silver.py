"""Silver tables that support incremental upserts.

Tables are partitioned by snapshot month. The key determines the month, so a correction always lands in the same
partition as the row it replaces. A delivery rewrites only recent partitions and those with late-arriving rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.catalog import Source
from lendmart.cleaning.steps import deduplicate_records
from lendmart.operators.changes import null_safe_join
from lendmart.sources.partitioned import PartitionedTable, Partitioning
from lendmart.sources.workspace import materialize

BY_SNAPSHOT_MONTH = Partitioning.by_month("snapshot_month", "snapshot_date")


class SilverTable:
    """A source's persisted silver table. After any sequence of merges, it matches a full rebuild from all records."""

    def __init__(self, spark: SparkSession, path: str, source: Source):
        self.source = source
        self.table = PartitionedTable(spark, path, source.key, BY_SNAPSHOT_MONTH)

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, records: DataFrame) -> None:
        """Overwrite the table with the deduplicated output of ``clean_records``."""
        self.table.load(deduplicate_records(records, self.source))

    def merge(self, records: DataFrame) -> None:
        """Upsert a delivery from ``clean_records``. Existing records are replaced only by newer ones."""
        self.table.upsert(records, ["record_id"])

    def note_versions(self) -> DataFrame:
        """Materialize a snapshot of the current keys and record IDs that is unaffected by later merges."""
        return materialize(self.read().select(*self.source.key, "record_id"))

    def compared_with(self, baseline: DataFrame) -> DataFrame:
        """Return the current rows with their ``change_kind`` since ``note_versions``: inserted, updated or kept."""
        new_id = F.col("l.record_id")
        old_id = F.col("r.record_id")
        kind = (
            F.when(old_id.isNull(), "inserted")
            .when(new_id != old_id, "updated")
            .otherwise("kept")
        )
        return null_safe_join(self.read(), baseline, self.source.key, "left").select(
            "l.*", kind.alias("change_kind")
        )
