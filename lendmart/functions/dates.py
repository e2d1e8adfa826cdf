"""Encode calendar months as consecutive integers so that month ranges become integer ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName, as_column


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of whole months from the start of year 0 to the given date."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: ColumnOrName) -> Column:
    """Convert a month index to the first day of that month."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), index)


def index_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an inclusive integer range, or null (which explodes to no rows) if ``end < start``."""
    return F.when(as_column(start) <= as_column(end), F.sequence(start, end))
