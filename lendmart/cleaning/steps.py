"""Apply the catalog's cleaning rules to a raw table. Rows are dropped only by deduplication, never for bad values."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import SOURCE_BY_NAME, METADATA_COLUMN_TYPES, Field, Source
from lendmart.functions.columns import cache_per_context, quote
from lendmart.functions.parsing import as_text, lenient_double
from lendmart.functions.repairs import FILL_ZERO
from lendmart.operators.dedup import latest_per_key, latest_per_key_where
from lendmart.operators.reshape import union_tables
from lendmart.operators.sieve import mark_repeated

_DUPLICATE_CANDIDATE_COLUMN = "_contested"


def resolve_fields(raw: DataFrame, source: Source) -> tuple[Field, ...]:
    """Return the field definition for every non-metadata column of a raw table.

    Missing optional columns are skipped, and a missing required column raises. Undeclared measures are zero-filled
    like declared ones, string measures are parsed as doubles, and any other column passes through.
    """
    source.check_columns(raw.columns)
    dtypes = {name.lower(): data_type for name, data_type in raw.dtypes}
    fields = [field for field in source.fields if field.name in dtypes]
    declared_cols = {field.name for field in fields} | METADATA_COLUMN_TYPES.keys()
    fields += [Field(name) for name in raw.columns if name.lower() not in declared_cols]

    def as_measure(field: Field) -> Field:
        return replace(
            field,
            repair=FILL_ZERO,
            read=lenient_double if dtypes[field.name.lower()] == "string" else None,
        )

    return tuple(
        as_measure(field) if source.is_measure(field.name) else field
        for field in fields
    )


def get_metadata_columns(raw: DataFrame) -> list[str]:
    """Return the export metadata columns present in a table."""
    present = {name.lower() for name in raw.columns}
    return [name for name in METADATA_COLUMN_TYPES if name in present]


@cache_per_context
def parse_field(field: Field) -> Column:
    """Parse a raw column into its typed value, without applying repairs."""
    raw_value = F.col(quote(field.name))
    return field.read(raw_value) if field.read else raw_value


def repair_field(field: Field) -> Column:
    """Apply the field's repair rule, if any, to its parsed column."""
    value = F.col(quote(field.clean_name))
    return field.repair.apply(value) if field.repair else value


def matches_format(field: Field) -> Column:
    """Check whether the value matches the field's format regex. Nulls evaluate to false."""
    return F.coalesce(as_text(quote(field.name)).rlike(field.format), F.lit(False))


@cache_per_context
def _build_parse_columns(fields: tuple[Field, ...]) -> list[Column]:
    return [parse_field(field).alias(field.clean_name) for field in fields]


@cache_per_context
def _build_repair_columns(fields: tuple[Field, ...]) -> list[Column]:
    validity_flags = [
        matches_format(field).cast("int").alias(field.flag_name)
        for field in fields
        if field.format
    ]
    return [
        repair_field(field).alias(field.clean_name) for field in fields
    ] + validity_flags


def parse_records(raw: DataFrame, source: Source) -> DataFrame:
    """Parse the dates and numbers in every raw record, without applying repairs."""
    return raw.select(
        *_build_parse_columns(resolve_fields(raw, source)), *get_metadata_columns(raw)
    )


def clean_records(raw: DataFrame, source: Source) -> DataFrame:
    """Parse, repair and flag every raw record without deduplicating. Requires no shuffle and supports streaming."""
    return parse_records(raw, source).select(
        *_build_repair_columns(resolve_fields(raw, source)), *get_metadata_columns(raw)
    )


def get_version_order(records: DataFrame) -> list[str]:
    """Return the columns used to order the versions of a key.

    Exports without a record_id are ordered by all columns, so deduplication is deterministic regardless of row order.
    """
    return ["record_id"] if "record_id" in records.columns else records.columns


def deduplicate_records(records: DataFrame, source: Source) -> DataFrame:
    """Return the latest record per entity and day. Dates are already parsed, so their format does not affect keys."""
    return latest_per_key(records, source.key, get_version_order(records))


def mark_duplicate_candidates(records: DataFrame, source: Source) -> DataFrame:
    """Flag records whose key may be duplicated. The flags remain valid for any subset of the records."""
    return mark_repeated(records, source.key, _DUPLICATE_CANDIDATE_COLUMN)


def deduplicate_candidates(flagged: DataFrame, source: Source) -> DataFrame:
    """Deduplicate flagged records like ``deduplicate_records``, scanning twice but shuffling only the candidates."""
    unique_records, candidates = (
        flagged.filter(F.col(_DUPLICATE_CANDIDATE_COLUMN) == flag).drop(
            _DUPLICATE_CANDIDATE_COLUMN
        )
        for flag in (False, True)
    )
    return union_tables([unique_records, deduplicate_records(candidates, source)])


def clean(raw: DataFrame, source: Source) -> DataFrame:
    """Clean and deduplicate a raw table to produce its silver rows."""
    return deduplicate_records(clean_records(raw, source), source)


def clean_where(raw: DataFrame, source: Source, wanted: Column) -> DataFrame:
    """Return the silver rows matching a predicate, shuffling far less data than filtering after deduplication."""
    records = clean_records(raw, source)
    return latest_per_key_where(records, source.key, get_version_order(records), wanted)


def clean_by_name(raw: DataFrame, table_name: str) -> DataFrame:
    """Clean a stored table using the catalog rules for ``table_name``, or return it unchanged if there are none."""
    source = SOURCE_BY_NAME.get(table_name)
    return (
        deduplicate_candidates(
            mark_duplicate_candidates(clean_records(raw, source), source), source
        )
        if source
        else raw
    )
