"""Lenient string parsers that return null for invalid input, regardless of ANSI mode.

Leading and trailing spaces and ASCII control characters are ignored, and only ASCII digits are recognized. The parsers
also accept columns that are already typed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName, as_column

PADDING_PATTERN = r"[\x00-\x20\x7f]*+"
_YEAR_PREFIX_PATTERN = rf"^{PADDING_PATTERN}(?!0000)[0-9]{{4}}(?![0-9])"
_INT_PATTERN = rf"^{PADDING_PATTERN}([+-]?[0-9]++)(?:\.[0-9]*+)?{PADDING_PATTERN}\z"
DOUBLE_PATTERN = rf"(?i)^{PADDING_PATTERN}(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?[df]?|nan|[+-]?inf(?:inity)?){PADDING_PATTERN}\z"


def as_text(value: ColumnOrName) -> Column:
    """Cast a column of any type to string."""
    return as_column(value).cast("string")


def strip_underscores(value: ColumnOrName) -> Column:
    """Remove all underscores from values such as ``23_`` or ``__9000__``."""
    return F.replace(as_text(value), F.lit("_"))


def lenient_date(value: ColumnOrName) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` (optionally followed by a time) as a date in years 1 to 9999."""
    # A plain cast would also accept a sign, year 0 and years of up to seven digits. The regex is more expensive than
    # the cast, so skip it for the standard format, which already rules out these cases.
    text = as_text(value)
    is_standard_format = (text >= "1") & (F.instr(text, "-") == len("yyyy-"))
    return F.when(
        is_standard_format | text.rlike(_YEAR_PREFIX_PATTERN), text.try_cast("date")
    )


def lenient_int(value: ColumnOrName) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``28.9`` becomes 28, while ``1e2`` becomes null."""
    return F.nullif(
        F.regexp_extract(as_text(value), _INT_PATTERN, 1), F.lit("")
    ).try_cast("int")


def lenient_double(value: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent, an infinity or an unsigned NaN."""
    # The cast trims all control characters except DEL, and accepts a sign before "NaN" but not before "nan".
    padded = F.replace(as_text(value), F.lit("\x7f"), F.lit(" "))
    return F.replace(padded, F.lit("NaN"), F.lit("nan")).try_cast("double")


def zero_normalized_double(value: ColumnOrName) -> Column:
    """Parse a double, normalizing ``-0.0`` to 0. They compare equal, but a Parquet filter on one skips the other."""
    return lenient_double(value) + 0.0


def stripped_int(value: ColumnOrName) -> Column:
    """Parse an integer after removing underscores."""
    return lenient_int(strip_underscores(value))


def stripped_double(value: ColumnOrName) -> Column:
    """Parse a double after removing underscores."""
    return lenient_double(strip_underscores(value))


def duration_in_months(value: ColumnOrName) -> Column:
    """Read ``12 Years and 4 Months`` as 148. Both parts are needed, and the result must fit 32 bits."""

    def extract_count(unit: str) -> Column:
        return F.regexp_substr(
            as_text(value), F.lit(f"(?<![0-9])[0-9]++(?= {unit})")
        ).try_cast("int")

    # The lambda makes Spark codegen split the enclosing projection into small methods. Compiled as one method, the
    # parsers for a full credit report take the JVM so long to optimize that the runtime doubles on a million rows.
    counts = F.array(extract_count("Years"), extract_count("Months"))
    return F.aggregate(
        counts,
        F.lit(0),
        lambda acc, count: F.try_add(F.try_multiply(acc, F.lit(12)), count),
    )
