"""Feeds that persist the source state a gold table needs between deliveries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import LOANS, PERSONAL_COLUMNS, Source
from lendmart.cleaning.steps import deduplicate_records
from lendmart.features.views import APPLICATION_KEY
from lendmart.functions.columns import struct_of
from lendmart.incremental.silver import BY_SNAPSHOT_MONTH
from lendmart.labels.rule import is_application
from lendmart.operators.changes import among
from lendmart.operators.reshape import union_tables
from lendmart.sources.batches import Logged, RecordLog
from lendmart.sources.partitioned import Partitioning


class Feed(Protocol):
    """Writes cleaned ``source`` records to a log partitioned by ``months``, which a gold table reads by ``name``."""

    name: str
    source: Source
    months: Partitioning

    def add(self, base_path: str, records: DataFrame, batch_id: int) -> Logged:
        """Append a delivery to the log under ``base_path``."""


@dataclass(frozen=True)
class SilverFeed:
    """Tracks the latest record per entity and date, optionally limited to ``columns``. PII columns are dropped."""

    source: Source
    columns: Sequence[str] = ()
    months = BY_SNAPSHOT_MONTH

    @property
    def name(self) -> str:
        return self.source.name

    def add(self, base_path: str, records: DataFrame, batch_id: int) -> Logged:
        if self.columns:
            records = records.select(*self.source.key, *self.columns, "record_id")
        log = RecordLog(
            f"{base_path}/{self.name}",
            partial(deduplicate_records, source=self.source),
            [self.months.column],
        )
        return log.add(self.months.added_to(records.drop(*PERSONAL_COLUMNS)), batch_id)


class ApplicationFeed:
    """Tracks applications, with ``loan_rows`` counting the ledger rows that represent each one.

    A correction may retract an application or reassign it to another customer, so each delivery is logged as row count
    deltas per application. Regular installments therefore affect no customers, and a broker has one row per day
    regardless of how many loans they originate.
    """

    name = "applications"
    source = LOANS
    months = Partitioning.by_month("start_month", "loan_start_date")

    _ledger = SilverFeed(LOANS, [*APPLICATION_KEY, "installment_num"])

    def add(self, base_path: str, records: DataFrame, batch_id: int) -> Logged:
        ledger = self._ledger.add(base_path, records, batch_id)
        deltas = (
            self._replacements(ledger)
            if batch_id > 0
            else ledger.batch.read().withColumn("loan_rows", F.lit(1))
        )
        applications = deltas.filter(is_application()).select(
            *APPLICATION_KEY, "loan_rows"
        )
        return RecordLog(
            f"{base_path}/{self.name}", self._net_rows, [self.months.column]
        ).add(applications, batch_id)

    def _replacements(self, ledger: Logged) -> DataFrame:
        """For each key in the batch, emit the current row with ``loan_rows`` 1 and any previous row with -1."""
        batch = ledger.batch.read()
        payload = F.struct(*self._ledger.columns)
        history = ledger.earlier().filter(
            BY_SNAPSHOT_MONTH.among(BY_SNAPSHOT_MONTH.touched_by(batch))
        )
        matched = among(history, batch.select(LOANS.key)).withColumn(
            "earlier_id", F.col("record_id")
        )
        current = struct_of(version=F.max_by(payload, "record_id"), loan_rows=F.lit(1))
        previous = struct_of(
            version=F.max_by(payload, "earlier_id"), loan_rows=F.lit(-1)
        )
        versions = (
            union_tables([batch, matched])
            .groupBy(LOANS.key)
            .agg(F.array(current, previous).alias("versions"))
        )
        return versions.select(F.inline("versions")).select("version.*", "loan_rows")

    def _net_rows(self, deltas: DataFrame) -> DataFrame:
        net_counts = deltas.groupBy(APPLICATION_KEY).agg(
            F.sum("loan_rows").alias("loan_rows")
        )
        return self.months.added_to(net_counts.filter("loan_rows != 0"))
