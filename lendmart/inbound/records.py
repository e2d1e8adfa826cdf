"""Extract headers and records from inbound files.

Spark's CSV reader requires one schema for all files. Inbound schemas vary, so the files are parsed with column
expressions instead, and columns are resolved against each file's own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import SOURCES, Source
from lendmart.functions.columns import (
    ColumnOrName,
    cache_per_context,
    lookup,
    struct_of,
)
from lendmart.functions.csv_text import non_blank_lines, first_line, split_csv_line

RECORDS_PER_CHUNK = 1000
STATUS_OK = "ok"


@cache_per_context
def _fields() -> Column:
    return split_csv_line("line")


def with_header(files: DataFrame) -> DataFrame:
    """Parse each file's first non-blank line into ``header`` and ``lower_names``. Both are null for empty files."""
    expressions = {
        "line": first_line("content"),
        "header": _fields(),
        "lower_names": F.transform("header", F.lower),
    }
    # Use a generator so each value is evaluated once. Spark would inline a plain expression into every filter on it.
    for name, expression in expressions.items():
        files = files.withColumn(name, F.explode(F.array(expression)))
    return files.drop("line")


def with_status(files: DataFrame) -> DataFrame:
    """Add the header, ``missing_columns`` and a validation ``status``, which is ``ok`` if the file can be cleaned.

    Column matching ignores case and order, and extra columns are allowed.
    """
    return with_header(files).withColumns(_build_status_columns())


@cache_per_context
def _build_status_columns() -> dict[str, Column]:
    required = lookup(
        {source.name: source.required for source in SOURCES}, "source_name"
    )
    missing = F.array_except(required, "lower_names")
    names = F.array_compact("lower_names")
    status = (
        F.when(required.isNull(), "unknown_source")
        .when(F.isnull("lower_names"), "empty")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_column")
        .when(F.size(missing) > 0, "missing_column")
        .otherwise(STATUS_OK)
    )
    return {"missing_columns": F.array_join(missing, ","), "status": status}


def filter_source_files(files: DataFrame, source: Source) -> DataFrame:
    """Return the files that belong to the given source."""
    return files.filter(F.col("source_name") == source.name)


def filter_valid_files(files: DataFrame, source: Source) -> DataFrame:
    """Return the source's files that pass header validation."""
    return with_status(filter_source_files(files, source)).filter(
        F.col("status") == STATUS_OK
    )


@cache_per_context
def _chunk_lines() -> Column:
    """Split the ``lines`` after the header into one or more chunks, each with its zero-based record ``offset``."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("lines") - 2, F.lit(0)), F.lit(RECORDS_PER_CHUNK)
    )
    return F.transform(
        offsets,
        lambda pos: struct_of(
            offset=pos, chunk=F.slice("lines", pos + 2, RECORDS_PER_CHUNK)
        ),
    )


def split_records(
    files: DataFrame, extra_cols: Sequence[ColumnOrName], keep_empty_files: bool = False
) -> DataFrame:
    """Explode files into records with ``file_id``, a 1-based ``record_no``, a ``fields`` array and ``extra_cols``.

    ``extra_cols`` are evaluated once per file. Lines are repartitioned in chunks before parsing, so a large file is
    distributed across tasks. With ``keep_empty_files``, a file without records yields one row with null fields.
    """
    file_lines = files.select(
        "file_id", *extra_cols, non_blank_lines("content").alias("lines")
    )
    passthrough_cols = file_lines.columns[:-1]
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    return (
        file_lines.select(*passthrough_cols, F.inline(_chunk_lines()))
        .repartition("file_id", "offset")
        .select("*", explode("chunk").alias("position", "line"))
        .withColumns(
            {"record_no": F.expr("offset + position + 1"), "fields": _fields()}
        )
        .select(*passthrough_cols, "record_no", "fields")
    )


@cache_per_context
def _field_at(index: int) -> Column:
    return F.get("fields", F.get("positions", index))


def map_fields_by_header(
    files: DataFrame, names: Sequence[str], extra_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Split files with parsed headers into records, adding a raw string column for each of the lowercase ``names``.

    Duplicate header names resolve to the first occurrence. A column missing from the header or from a short record is
    null. Extra fields remain in ``fields``.
    """
    positions = F.transform(
        F.lit(list(names)),
        lambda name: F.array_position("lower_names", name).cast("int") - 1,
    )
    records = split_records(files, [positions.alias("positions"), *extra_cols])
    return records.withColumns(
        {name: _field_at(index) for index, name in enumerate(names)}
    ).drop("positions")
