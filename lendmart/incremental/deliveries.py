"""Filter and split records by load date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loaded_between(
    records: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return records with ``start <= load_date < end``. Pass None to leave either side unbounded."""
    if start is not None:
        records = records.filter(F.col("load_date") >= start)
    return records if end is None else records.filter(F.col("load_date") < end)


def split_deliveries(records: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split all records into consecutive deliveries at the given load date cutoffs."""
    return [
        loaded_between(records, start, end)
        for start, end in zip((None, *cutoffs), (*cutoffs, None))
    ]
