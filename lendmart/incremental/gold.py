"""Incrementally maintained gold tables that recompute only the loans or customers affected by a delivery."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.columns import struct_of
from lendmart.incremental.derivations import Derivation
from lendmart.incremental.feeds import Feed
from lendmart.operators.changes import among, diff_tables
from lendmart.operators.reshape import union_tables
from lendmart.parallel import map_concurrently, run_concurrently
from lendmart.privacy import assert_no_personal_data
from lendmart.sources.batches import Logged, RecordLog
from lendmart.sources.files import read_marker, write_marker
from lendmart.sources.partitioned import PartitionedTable, Partitioning
from lendmart.sources.tables import write_table

_GOLD = "gold"


class GoldTable:
    """A gold table stored at ``<folder>/gold/<name>``, along with its feed logs and a partition index.

    The index maps each entity (``Derivation.owner``) to every log and table partition that has ever held its rows. A
    delivery reads only the partitions of affected entities and rewrites only those with changed rows.

    After any sequence of deliveries, the table matches a full rebuild from all their records. Retry an interrupted
    delivery by applying it again. If it had started modifying the table, both the table and the change report are
    rebuilt from the logs.
    """

    def __init__(self, spark: SparkSession, folder: str, derivation: Derivation):
        self.spark = spark
        self.folder = folder
        self.derivation = derivation
        partitioning = self._by_start(derivation.start_date)
        self.table = PartitionedTable(
            spark, f"{folder}/{_GOLD}/{derivation.name}", derivation.key, partitioning
        )
        # Number of deliveries applied to the table; empty while a write is in progress.
        self._state_marker = f"{folder}/_REFLECTED"
        # Alternate between two markers so that a crash while writing one cannot make the table look uninitialized.
        self._count_markers = [f"{folder}/_DELIVERIES_{slot}" for slot in range(2)]

    def read(self) -> DataFrame:
        return self.table.read()

    def next_number(self) -> int:
        """Return the next batch ID, or the ID to retry if the last delivery was interrupted."""
        return max(
            int(read_marker(self.spark, marker) or 0) for marker in self._count_markers
        )

    def apply(
        self, delivery: Mapping[str, DataFrame], batch_id: int
    ) -> DataFrame | None:
        """Apply a delivery of cleaned records keyed by source name. Batch 0 reinitializes the table and returns None.

        Later batches return the changed rows in ``diff_tables`` format. The result is valid until the next delivery.
        """

        def append_to_log(feed: Feed) -> tuple[str, Logged]:
            return feed.name, feed.add(
                f"{self.folder}/records", delivery[feed.source.name], batch_id
            )

        if batch_id == 0:
            for marker in self._count_markers:
                write_marker(self.spark, marker, "")
        logs = dict(map_concurrently(self.spark, append_to_log, self.derivation.feeds))
        is_unmodified = read_marker(self.spark, self._state_marker) == str(batch_id)
        changes = None
        if batch_id > 0:
            diff = self._changes(logs, self._index(logs, batch_id), is_unmodified)
            changes = write_table(diff, f"{self.folder}/last_delivery/changes").read()

        write_marker(self.spark, self._state_marker, "")
        if batch_id == 0:
            run_concurrently(
                self.spark,
                partial(self._build, logs),
                partial(self._index, logs, batch_id),
            )
        elif is_unmodified:
            self.table.apply_changes(changes)
        else:
            self._build(logs)
        for marker in (self._state_marker, self._count_markers[batch_id % 2]):
            write_marker(self.spark, marker, str(batch_id + 1))
        return changes

    def _by_start(self, day: str) -> Partitioning:
        return Partitioning.by_period(
            f"start_{self.derivation.period}", day, self.derivation.period
        )

    def _derive(self, read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
        feeds = self.derivation.feeds
        return self.derivation.build(
            {feed.name: read_feed(feed).drop(feed.months.column) for feed in feeds}
        )

    def _build(self, logs: Mapping[str, Logged]) -> None:
        df = self._derive(lambda feed: logs[feed.name].current())
        assert_no_personal_data(df.columns)
        self.table.load(df)

    def _index(self, logs: Mapping[str, Logged], batch_id: int) -> Logged:
        """Index the batch's partitions (``places``) by entity. Date partitioning bounds the list size per entity."""
        entity_key = self.derivation.owner
        feeds = self.derivation.feeds

        def build_entries(
            feed: Feed, table: str, partitioning: Partitioning
        ) -> DataFrame:
            entry = struct_of(table=F.lit(table), partition=partitioning.folder_value())
            return partitioning.added_to(logs[feed.name].batch.read()).select(
                entity_key, F.array(entry).alias("places")
            )

        def merge_entries(df: DataFrame) -> DataFrame:
            exploded = df.select(entity_key, F.explode("places").alias("place"))
            return exploded.groupBy(entity_key).agg(
                F.collect_set("place").alias("places")
            )

        log_entries = [build_entries(feed, feed.name, feed.months) for feed in feeds]
        gold_entries = build_entries(feeds[0], _GOLD, self._by_start("loan_start_date"))
        return RecordLog(f"{self.folder}/index", merge_entries).add(
            union_tables([*log_entries, gold_entries]), batch_id
        )

    def _changes(
        self, logs: Mapping[str, Logged], index: Logged, is_unmodified: bool
    ) -> DataFrame:
        """Compute the delivery's diff. Old rows come from the table if it is unmodified, otherwise from the logs."""
        filter_entities = partial(
            among, wanted=index.batch.read().select(self.derivation.owner)
        )
        partitions = defaultdict(list)
        index_entries = union_tables(
            [filter_entities(index.earlier()), index.batch.read()]
        )
        for table, partition in (
            index_entries.select(F.inline("places")).distinct().collect()
        ):
            partitions[table].append(partition)

        def filter_affected(feed: Feed, df: DataFrame) -> DataFrame:
            return filter_entities(df.filter(feed.months.among(partitions[feed.name])))

        def recompute(read_state: Callable[..., DataFrame]) -> DataFrame:
            return self._derive(
                lambda feed: read_state(logs[feed.name], partial(filter_affected, feed))
            )

        old_rows = (
            filter_entities(self.table.read(partitions[_GOLD]))
            if is_unmodified
            else recompute(Logged.previous)
        )
        return diff_tables(old_rows, recompute(Logged.current), self.table.key)
