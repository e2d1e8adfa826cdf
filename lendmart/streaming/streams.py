"""Factories for streaming jobs that read a landing zone. Each job stores its tables and checkpoint under ``folder``."""

from datetime import date

from lendmart.catalog import (
    CLICKSTREAM,
    CUSTOMER_SOURCES,
    FINANCIALS,
    LOANS,
    SOURCE_BY_NAME,
)
from lendmart.incremental.derivations import (
    ACTIVITY_MATCHES,
    FEATURES,
    LABELS,
    Derivation,
)
from lendmart.inputs import Tables, read_silver, require_finished_run
from lendmart.periods import REPORTING_DATE
from lendmart.streaming.applications import ApplicationFeatureStream
from lendmart.streaming.files import FileLandingStream
from lendmart.streaming.job import LandingZone, StreamJob
from lendmart.streaming.repayments import LATE_AFTER_DAYS, WeeklyRepaymentStream
from lendmart.streaming.tables import (
    SERVING_BUCKETS,
    GoldStream,
    LatestReportStream,
    SilverStream,
)


def _gold_stream(
    landing: LandingZone, folder: str, derivation: Derivation
) -> StreamJob:
    return GoldStream(
        {source.name: landing.raw(source) for source in derivation.sources},
        folder,
        derivation,
    )


def bronze_files(landing: LandingZone, folder: str) -> StreamJob:
    """Ingest each inbound CSV file into bronze exactly once, and quarantine invalid files."""
    return FileLandingStream(landing.inbound_files(), folder)


def silver_table(
    landing: LandingZone, folder: str, source: str = CLICKSTREAM.name
) -> StreamJob:
    """Maintain a source's silver table, handling duplicates, corrections and late-arriving rows."""
    return SilverStream(
        landing.raw(SOURCE_BY_NAME[source]), folder, SOURCE_BY_NAME[source]
    )


def label_store(landing: LandingZone, folder: str) -> StreamJob:
    """Maintain the loan default labels, retracting a default when a correction reverses it."""
    return _gold_stream(landing, folder, LABELS)


def feature_store(landing: LandingZone, folder: str) -> StreamJob:
    """Maintain the feature store from all four sources."""
    return _gold_stream(landing, folder, FEATURES)


def activity_matches(landing: LandingZone, folder: str) -> StreamJob:
    """Match applications to activity snapshots, updating a match when a better snapshot arrives late."""
    return _gold_stream(landing, folder, ACTIVITY_MATCHES)


def latest_financials(
    landing: LandingZone,
    folder: str,
    as_of: date = REPORTING_DATE,
    buckets: int = SERVING_BUCKETS,
) -> StreamJob:
    """Maintain a serving table of each customer's latest credit report and ratios."""
    return LatestReportStream(landing.raw(FINANCIALS), folder, as_of, buckets)


def application_features(landing: LandingZone, folder: str, datamart: str) -> StreamJob:
    """Emit each incoming application once, enriched with features from a datamart's silver tables."""

    def read_silver_tables() -> Tables:
        require_finished_run(landing.spark, datamart)
        return {
            source.name: read_silver(landing.spark, datamart, source)
            for source in CUSTOMER_SOURCES
        }

    return ApplicationFeatureStream(landing.raw(LOANS), folder, read_silver_tables)


def weekly_repayments(
    landing: LandingZone, folder: str, late_after_days: int = LATE_AFTER_DAYS
) -> StreamJob:
    """Maintain weekly totals of due, paid and overdue installments, and route late records to a separate table."""
    return WeeklyRepaymentStream(landing.raw(LOANS), folder, late_after_days)
