"""Audits of raw records. Rules come from the catalog, so the audits cannot drift from the cleaning logic."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import SOURCE_BY_NAME, Field, Source
from lendmart.cleaning.steps import (
    resolve_fields,
    matches_format,
    deduplicate_records,
    parse_records,
    parse_field,
)
from lendmart.functions.columns import quote, quote_all, struct_of
from lendmart.functions.parsing import as_text, lenient_date
from lendmart.operators.reshape import union_named_tables


def _apply_per_source(
    raw: Mapping[str, DataFrame], transform: Callable[[DataFrame, Source], DataFrame]
) -> DataFrame:
    return union_named_tables(
        {name: transform(df, SOURCE_BY_NAME[name]) for name, df in raw.items()},
        "source_name",
    )


def _is_rule_hit(field: Field) -> Column:
    return (
        field.repair.fires(F.col(quote(field.clean_name)))
        if field.repair
        else ~matches_format(field)
    )


def _count_source_rule_hits(raw: DataFrame, source: Source) -> DataFrame:
    rows_checked = F.count("*")
    hit_counts = (
        struct_of(
            column_name=F.lit(field.name),
            rows_checked=rows_checked,
            hits=F.count_if(_is_rule_hit(field)),
        )
        for field in resolve_fields(raw, source)
        if field.repair or field.format
    )
    deduplicated = deduplicate_records(parse_records(raw, source), source)
    return deduplicated.agg(F.array(*hit_counts).alias("counts")).select(
        F.inline("counts")
    )


def count_rule_hits(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the deduplicated rows that each repair or format rule fills, replaces or flags, per source and column."""
    return _apply_per_source(raw, _count_source_rule_hits)


def _find_source_parse_failures(raw: DataFrame, source: Source) -> DataFrame:
    failure_exprs = (
        F.when(F.isnull(parse_field(field)), as_text(quote(field.name))).alias(
            field.name
        )
        for field in resolve_fields(raw, source)
        if field.read
    )
    unpivoted = raw.select("record_id", *failure_exprs).unpivot(
        "record_id", None, "column_name", "raw_value"
    )
    return unpivoted.filter("raw_value IS NOT NULL")


def find_parse_failures(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-null raw values that parse to null, reported once per record and including superseded versions."""
    return _apply_per_source(raw, _find_source_parse_failures).distinct()


def _hash_raw_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Project each row to ``entity_id``, unparsed date (``spelling``), ``record_id`` and value hash (``digest``)."""
    value_cols = quote_all(
        field.name
        for field in resolve_fields(raw, source)
        if field.name not in source.key
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*value_cols, *map(F.isnull, value_cols))
    return raw.select(*source.key, "record_id", row_hash).toDF(
        "entity_id", "spelling", "record_id", "digest"
    )


def find_duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Find keys with multiple raw rows, with version and date variant counts, the retained record and a conflict flag.

    Raw values are compared by 64-bit hash so that only narrow rows are shuffled. Rows are aggregated by record, then
    date string, then key, with partial aggregation before each shuffle, so a key may have any number of versions.
    """
    hashed_rows = _apply_per_source(raw, _hash_raw_rows)
    entity_key = ["source_name", "entity_id"]
    record_stats = hashed_rows.groupBy(*entity_key, "spelling", "record_id").agg(
        F.count("*").alias("raw_rows"), F.max("digest").alias("digest")
    )
    date_variant_stats = record_stats.groupBy(*entity_key, "spelling").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.count("*").alias("versions"),
        F.max("record_id").alias("newest"),
        F.min("digest").alias("lowest_digest"),
        F.max("digest").alias("highest_digest"),
    )
    key_stats = date_variant_stats.groupBy(
        *entity_key, lenient_date("spelling").alias("snapshot_date")
    ).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("versions").alias("versions"),
        F.count("spelling").alias("date_spellings"),
        F.max("newest").alias("kept_record_id"),
        (F.min("lowest_digest") != F.max("highest_digest")).alias("conflicting"),
    )
    return key_stats.filter("raw_rows > 1")
