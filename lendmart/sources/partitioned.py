"""A partitioned Parquet table that is updated by rewriting only the affected partitions."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.functions.columns import quote_all
from lendmart.operators.changes import null_safe_join
from lendmart.operators.dedup import latest_per_key
from lendmart.sources.files import read_marker, write_marker
from lendmart.sources.tables import rebalance_for_write, write_table
from lendmart.sources.workspace import Scratch

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A date or integer partition ``column`` and the SQL expression (``formula``) that derives it from a row's key."""

    column: str
    formula: str

    @classmethod
    def by_period(cls, column: str, day: str, period: str) -> "Partitioning":
        """Partition by a date column truncated to ``month``, ``week`` or ``day``."""
        return cls(column, day if period == "day" else f"trunc({day}, '{period}')")

    @classmethod
    def by_month(cls, column: str, day: str) -> "Partitioning":
        return cls.by_period(column, day, "month")

    @classmethod
    def by_hash(cls, column: str, key: str, buckets: int) -> "Partitioning":
        return cls(column, f"pmod(hash({key}), {buckets})")

    def folder_value(self) -> Column:
        """Return the partition value as it appears in directory names."""
        return F.coalesce(F.col(self.column).cast("string"), F.lit(NULL_PARTITION))

    def added_to(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.column, F.expr(self.formula))

    def among(self, partitions: Collection[str]) -> Column:
        """Return a predicate that selects the given partitions and lets Spark prune the rest."""
        return self.folder_value().isin(list(partitions))

    def touched_by(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of the rows. The date range or bucket count bounds the result size."""
        return sorted(
            value
            for (value,) in self.added_to(rows)
            .select(self.folder_value())
            .distinct()
            .collect()
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with one row per ``key``, readable by any Parquet reader.

    Spark's dynamic partition overwrite replaces directories one at a time, so a crash can lose rows. ``upsert``
    therefore stages the new data first. Unstaged writes are intended for tables that can be recomputed.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    partitioning: Partitioning

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return bool(read_marker(self.spark, self._schema_path))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is only valid until the next write."""
        self._publish_staged()
        df = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        if partitions is not None:
            df = df.filter(self.partitioning.among(partitions))
        return df.drop(self.partitioning.column)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        table = write_table(self._placed(rows), self.path, [self.partitioning.column])
        metadata = table.schema.jsonValue() | {
            "partitioned_by": self.partitioning.formula
        }
        write_marker(self.spark, self._schema_path, json.dumps(metadata))

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing files. Their keys must not already be in the table."""
        if self.exists():
            self._placed(rows).write.parquet(
                self.path, mode="append", partitionBy=self.partitioning.column
            )
        else:
            self.load(rows)

    def compact(self, partitions: Collection[str]) -> None:
        """Compact the small files left by appends in the given partitions."""
        self._replace_safely(self.read(partitions))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions unchanged."""
        if self.exists():
            writer = self._placed(rows).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(
                self.path, mode="overwrite", partitionBy=self.partitioning.column
            )
        else:
            self.load(rows)

    def upsert(self, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert rows, keeping the existing or incoming row with the highest ``order_by`` per key. No key is deleted.

        Upserts are idempotent and order-independent. Stale rows are ignored, and if the rest all have new keys they
        are appended. Otherwise the affected partitions are staged in full and marked as pending before being
        published, so that the next read or upsert after a crash republishes them.
        """
        if not self.exists():
            self.load(latest_per_key(rows, self.key, order_by))
        elif affected_partitions := self.partitioning.touched_by(rows):
            existing_df = self.read(affected_partitions)
            if dict(existing_df.dtypes) != dict(rows.dtypes):
                raise ValueError(
                    f"the columns of {self.path} cannot change without a new load"
                )
            with Scratch(self.spark) as scratch:
                flagged_df = scratch.materialize(
                    self._winners(rows, existing_df, order_by)
                )
                agg_exprs = F.collect_set(self.partitioning.folder_value()), F.bool_or(
                    "_replace"
                )
                changed_partitions, has_updates = (
                    self.partitioning.added_to(flagged_df).agg(*agg_exprs).first()
                )
                upserts_df = flagged_df.select(quote_all(existing_df.columns))
                if has_updates:
                    unchanged_df = null_safe_join(
                        self.read(changed_partitions), upserts_df, self.key, "left_anti"
                    )
                    self._replace_safely(unchanged_df.unionByName(upserts_df))
                elif changed_partitions:
                    self.append(upserts_df)

    def apply_changes(self, changes_df: DataFrame) -> None:
        """Apply the inserts, updates and deletes in a materialized ``diff_tables`` result."""
        partitioned_df = self.partitioning.added_to(changes_df)
        upsert_counts = dict(
            partitioned_df.groupBy(self.partitioning.folder_value())
            .agg(F.count("new"))
            .collect()
        )
        if not upsert_counts:
            return

        def read_unchanged_rows(partitions: Collection[str]) -> DataFrame:
            return null_safe_join(
                self.read(partitions), changes_df, self.key, "left_anti"
            )

        # Dynamic overwrite skips partitions with no remaining rows, so those are overwritten explicitly by path.
        empty_partitions = {
            partition for partition, count in upsert_counts.items() if count == 0
        }
        if empty_partitions:
            empty_partitions -= set(
                self.partitioning.touched_by(read_unchanged_rows(empty_partitions))
            )
        upserts_df = changes_df.filter("new IS NOT NULL").select(*self.key, "new.*")
        self.replace_partitions(
            read_unchanged_rows(upsert_counts).unionByName(upserts_df)
        )
        for partition in empty_partitions:
            write_table(
                upserts_df.limit(0),
                f"{self.path}/{self.partitioning.column}={partition}",
            )

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_SCHEMA"

    @property
    def _staged_path(self) -> str:
        return f"{self.path}/_staging/rows"

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_staging/pending"

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rebalance_for_write(
            self.partitioning.added_to(rows), [self.partitioning.column]
        )

    def _stored_schema(self) -> StructType:
        metadata_json = read_marker(self.spark, self._schema_path)
        if not metadata_json:
            raise FileNotFoundError(f"nothing has been loaded into {self.path} yet")
        metadata = json.loads(metadata_json)
        if (
            stored_formula := metadata.get("partitioned_by", self.partitioning.formula)
        ) != self.partitioning.formula:
            raise ValueError(
                f"{self.path} is partitioned by {stored_formula}, not by {self.partitioning.formula}"
            )
        return StructType.fromJson(metadata)

    def _winners(
        self, rows: DataFrame, existing_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Return incoming rows that have a new key or outrank the existing row, flagging updates in ``_replace``."""
        ranks_df = existing_df.select(*self.key, F.struct(*order_by).alias("rank"))
        joined_df = null_safe_join(
            latest_per_key(rows, self.key, order_by), ranks_df, self.key, "left"
        )
        is_new = F.isnull("r.rank")
        incoming_rank = F.struct(*(f"l.{name}" for name in order_by))
        return joined_df.filter(is_new | (incoming_rank > F.col("r.rank"))).select(
            "l.*", (~is_new).alias("_replace")
        )

    def _replace_safely(self, rows: DataFrame) -> None:
        write_table(rows, self._staged_path)
        write_marker(self.spark, self._pending_path, "yes")
        self._publish_staged()

    def _publish_staged(self) -> None:
        if read_marker(self.spark, self._pending_path):
            staged_df = self.spark.read.schema(self._stored_schema()).parquet(
                self._staged_path
            )
            self.replace_partitions(staged_df.drop(self.partitioning.column))
            write_marker(self.spark, self._pending_path, "")
            write_table(staged_df.limit(0), self._staged_path)
