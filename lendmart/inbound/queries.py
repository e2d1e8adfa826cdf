"""Job entry points for the inbound CSV files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import ATTRIBUTES, CLICKSTREAM, LOANS
from lendmart.inbound.checks import infer_column_types, validate_headers
from lendmart.inbound.reading import (
    clean_each_file,
    discover_measures,
    read_permissively,
)
from lendmart.inputs import Inputs


def csv_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each inbound file has the columns required by its source's cleaning rules."""
    return validate_headers(Inputs(spark, data_dir).inbound_files())


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each inbound file's column types, showing where malformed values force numeric columns to string."""
    return infer_column_types(Inputs(spark, data_dir).inbound_files())


def csv_permissive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer attribute files into one schema, tolerating differing headers and ragged rows."""
    return read_permissively(Inputs(spark, data_dir).inbound_files(), ATTRIBUTES)


def clean_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the inbound ledger files, applying each rule only to files that contain its column."""
    return clean_each_file(Inputs(spark, data_dir).inbound_files(), LOANS)


def prefix_feature_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all clickstream measures from the inbound files. The number of measures may vary by file."""
    return discover_measures(Inputs(spark, data_dir).inbound_files(), CLICKSTREAM)
