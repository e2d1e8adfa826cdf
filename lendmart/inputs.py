"""Read the tables in a data folder at the cleaning stage a job requires."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import CUSTOMER_SOURCES, LOANS, SOURCES, Source
from lendmart.cleaning.steps import clean, clean_records, clean_where
from lendmart.labels.rule import is_application
from lendmart.parallel import map_concurrently
from lendmart.sources.run_state import RunState

Tables = dict[str, DataFrame]


def read_silver(spark: SparkSession, datamart_dir: str, source: Source) -> DataFrame:
    """Read a source's silver table from a datamart's base folder."""
    return spark.read.parquet(f"{datamart_dir}/silver/{source.name}")


def require_finished_run(spark: SparkSession, folder: str) -> RunState | None:
    """Return the last run's state, if any. Raise if it is unfinished, as tables may be only partially overwritten."""
    state = RunState.read(spark, folder)
    if state and not state.finished:
        raise RuntimeError(f"the last run over {folder} has not finished")
    return state


class Inputs:
    """Reads tables from a folder of raw exports (e.g. ``raw_loans.parquet``) or a finished datamart's base folder.

    For a datamart, the bronze tables serve as the raw data, and silver and gold tables are read rather than recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def is_datamart(self) -> bool:
        return require_finished_run(self.spark, self.folder) is not None

    def raw(self, source: Source) -> DataFrame:
        """Read a source's raw records as delivered."""
        name = (
            f"bronze/{source.name}"
            if self.is_datamart
            else f"raw_{source.name}.parquet"
        )
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def records(self, source: Source) -> DataFrame:
        """Return all versions of the cleaned records, for jobs that can skip the deduplication shuffle."""
        return clean_records(self.raw(source), source)

    def silver(self, source: Source, required_columns: Sequence[str] = ()) -> DataFrame:
        """Return one cleaned row per entity and day. Fail if an optional column in ``required_columns`` is missing."""
        df = (
            read_silver(self.spark, self.folder, source)
            if self.is_datamart
            else clean(self.raw(source), source)
        )
        if required_columns:
            source.check_columns(df.columns, required_columns)
        return df

    def openings(self) -> DataFrame:
        """Return the application rows of the silver ledger, for jobs that do not need repayments."""
        if self.is_datamart:
            return self.silver(LOANS).filter(is_application())
        return clean_where(self.raw(LOANS), LOANS, is_application())

    def gold(self, name: str) -> DataFrame:
        """Read a gold table. Only available for a datamart."""
        return self.spark.read.parquet(f"{self.folder}/gold/{name}")

    def inbound_files(self) -> DataFrame:
        """Read the CSV files sent by branches, one file per row."""
        return self.spark.read.parquet(f"{self.folder}/inbound_files.parquet")

    def all_raw(self, sources: Sequence[Source] = SOURCES) -> Tables:
        return self._by_name(self.raw, sources)

    def all_records(self, sources: Sequence[Source] = SOURCES) -> Tables:
        return self._by_name(self.records, sources)

    def all_silver(self, sources: Sequence[Source] = SOURCES) -> Tables:
        return self._by_name(self.silver, sources)

    def for_lookups(self, sources: Sequence[Source] = CUSTOMER_SOURCES) -> Tables:
        """Return the sources' silver tables, plus ``loans`` filtered to application rows."""
        return self._by_name(
            lambda src: self.openings() if src is LOANS else self.silver(src),
            [*sources, LOANS],
        )

    def _by_name(
        self, read: Callable[[Source], DataFrame], sources: Sequence[Source]
    ) -> Tables:
        # Opening a table lists its files and reads a Parquet footer, so open the tables concurrently.
        return {
            source.name: df
            for source, df in zip(sources, map_concurrently(self.spark, read, sources))
        }
