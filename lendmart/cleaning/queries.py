"""Clean a raw table from a data directory, write it to ``target`` (default: a new shared temp path) and return it."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, Source
from lendmart.cleaning.steps import clean
from lendmart.inputs import Inputs
from lendmart.sources.tables import write_table
from lendmart.sources.workspace import new_temp_path


def _write_silver_table(
    spark: SparkSession, data_dir: str, source: Source, target: str | None
) -> DataFrame:
    silver = clean(Inputs(spark, data_dir).raw(source), source)
    return write_table(
        silver, target or new_temp_path(spark, f"silver-{source.name}")
    ).read()


def silver_clickstream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of web activity per customer and day, with missing measures filled with zero."""
    return _write_silver_table(spark, data_dir, CLICKSTREAM, target)


def silver_attributes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of personal details per customer and day, with invalid ages replaced and SSN format validated."""
    return _write_silver_table(spark, data_dir, ATTRIBUTES, target)


def silver_financials(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the table of typed credit reports per customer and day, with outlier counts and placeholders repaired."""
    return _write_silver_table(spark, data_dir, FINANCIALS, target)


def silver_loans(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the typed repayment ledger per loan and day, with missing amounts filled with zero."""
    return _write_silver_table(spark, data_dir, LOANS, target)
