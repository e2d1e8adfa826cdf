"""PII checks that keep names and identity numbers out of the gold layer."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lendmart.catalog import PERSONAL_COLUMNS
from lendmart.sources.tables import StoredTable, log_table_size, write_table


class PersonalDataError(ValueError):
    """Raised when personal data would be written to a table that modellers can read."""


def assert_no_personal_data(columns: Iterable[str]) -> None:
    """Raise ``PersonalDataError`` if any column is listed in ``PERSONAL_COLUMNS``."""
    pii_columns = [column for column in columns if column.lower() in PERSONAL_COLUMNS]
    if pii_columns:
        raise PersonalDataError(f"gold tables must not hold {', '.join(pii_columns)}")


def write_gold_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Check that the table has no PII columns, then write it and log its size."""
    assert_no_personal_data(df.columns)
    return log_table_size(write_table(df, path, partition_by))
