"""Split a column of CSV text into lines and fields, for files whose schema is not known in advance.

Lines end in LF or CRLF, and blank lines are skipped. Double-quoted fields may contain commas and backslash-escaped
quotes or backslashes. Empty fields become null, and whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName

_NON_BLANK_PATTERN = r"[^\x00-\x20\x7f]"
_FIRST_LINE_PATTERN = (
    rf"(?md)^[\x00-\x09\x0b-\x20\x7f]*+{_NON_BLANK_PATTERN}.*?(?=\r?\n|\z)"
)
# Possessive quantifiers keep matching iterative, which avoids a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FIELD_PATTERN = rf"(?s)({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_UNQUOTE_PATTERN = r'\\(["\\])|^"|"\z'


def first_line(content: ColumnOrName) -> Column:
    """Return the first non-blank line, or null if there is none."""
    # regexp_substr would evaluate the regex twice, once just to check for a match.
    return F.get(
        F.array_remove(F.array(F.regexp_extract(content, _FIRST_LINE_PATTERN, 0)), ""),
        0,
    )


def non_blank_lines(content: ColumnOrName) -> Column:
    """Return all non-blank lines without line endings. Null content yields an empty array."""
    text = F.replace(F.coalesce(content, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_NON_BLANK_PATTERN))


def _unquote(field: Column) -> Column:
    return F.when(
        field.like('"%"'), F.regexp_replace(field, _UNQUOTE_PATTERN, "$1")
    ).otherwise(field)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. Lines without quotes (the common case) skip regex extraction."""
    extracted = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
    fields = F.when(F.contains(line, F.lit('"')), extracted).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", field))
