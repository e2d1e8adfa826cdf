"""Parse inbound files into source records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import Source
from lendmart.cleaning.steps import parse_field, repair_field
from lendmart.functions.columns import struct_of
from lendmart.functions.parsing import lenient_date, lenient_double
from lendmart.inbound.records import (
    filter_source_files,
    map_fields_by_header,
    filter_valid_files,
    with_header,
)
from lendmart.operators.dedup import latest_per_key


def read_permissively(files: DataFrame, source: Source) -> DataFrame:
    """Read a source's files into its columns as raw strings, regardless of header. No records are rejected.

    ``ragged`` flags records whose field count differs from the header's.
    """
    source_files = with_header(filter_source_files(files, source))
    records = map_fields_by_header(
        source_files, source.columns, [F.size("header").alias("header_size")]
    )
    is_ragged = F.size("fields") != F.col("header_size")
    return records.select(
        "file_id", "record_no", *source.columns, is_ragged.alias("ragged")
    )


def clean_each_file(files: DataFrame, source: Source) -> DataFrame:
    """Parse, repair and deduplicate a source's valid files, keeping the last record per key within each file.

    A repair applies only if the file contains the column, so missing optional columns stay null.
    """
    repair_fields = {
        f"has_{field.name}": field for field in source.fields if field.repair
    }
    presence_flags = [
        F.array_contains("lower_names", field.name).alias(flag)
        for flag, field in repair_fields.items()
    ]
    parsed_cols = (
        parse_field(field).alias(field.clean_name) for field in source.fields
    )
    cleaned = (
        map_fields_by_header(
            filter_valid_files(files, source), source.columns, presence_flags
        )
        .select("file_id", "record_no", *repair_fields, *parsed_cols)
        .withColumns(
            {
                field.clean_name: F.when(F.col(flag), repair_field(field))
                for flag, field in repair_fields.items()
            }
        )
        .drop(*repair_fields)
    )
    return latest_per_key(cleaned, ["file_id", *source.key], ["record_no"]).drop(
        "record_no"
    )


def discover_measures(files: DataFrame, source: Source) -> DataFrame:
    """Unpivot valid files to one row per record and measure, identifying measure columns by prefix in each header.

    Empty, unparseable and missing values default to 0.
    """
    columns = F.transform(
        "header", lambda name, position: struct_of(feature_name=name, position=position)
    )
    measures = F.filter(
        columns, lambda column: column["feature_name"].startswith(source.measure_prefix)
    )
    value = F.zeroifnull(lenient_double(F.get("fields", "position")))
    return (
        map_fields_by_header(
            filter_valid_files(files, source), source.key, [measures.alias("measures")]
        )
        .withColumn("snapshot_date", lenient_date("snapshot_date"))
        .select("*", F.inline("measures"))
        .select(
            "file_id",
            "record_no",
            "feature_name",
            *source.key,
            value.alias("feature_value"),
        )
    )
