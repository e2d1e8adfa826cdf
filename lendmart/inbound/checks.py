"""Header validation and schema inference for inbound files before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.csv_text import non_blank_lines
from lendmart.functions.parsing import DOUBLE_PATTERN, lenient_date
from lendmart.inbound.records import split_records, with_header, with_status

_INT_PATTERN = r"^[+-]?0*[0-9]{1,19}\z"
_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

# Numeric and temporal types, each ordered from narrowest to widest. A mix of the two falls back to string.
_NUMERIC_TYPES = ["int", "bigint", "double"]
_TYPES = [*_NUMERIC_TYPES, "date", "timestamp", "string"]


def validate_headers(files: DataFrame) -> DataFrame:
    """Check each file for its source's required columns and count its records."""
    record_count = F.greatest(F.size(non_blank_lines("content")) - 1, F.lit(0)).cast(
        "bigint"
    )
    return with_status(files).select(
        "file_id", "status", "missing_columns", record_count.alias("record_count")
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index of the first type in ``_TYPES`` that can represent the value, or null for null input."""

    def fits_in_bits(bits: int) -> Column:
        return value.try_cast("decimal(19)").between(
            -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
        )

    type_index, length = _TYPES.index, F.length(value)
    int_type = F.when((length <= 9) | fits_in_bits(32), type_index("int")).when(
        fits_in_bits(64), type_index("bigint")
    )
    temporal_type = F.when(length == len("yyyy-MM-dd"), type_index("date")).otherwise(
        type_index("timestamp")
    )
    return (
        F.when(value.rlike(_INT_PATTERN), int_type.otherwise(type_index("double")))
        .when(value.rlike(DOUBLE_PATTERN), type_index("double"))
        .when(
            value.rlike(_DATETIME_PATTERN) & lenient_date(value).isNotNull(),
            temporal_type,
        )
        .when(value.isNotNull(), type_index("string"))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that can represent all values in each column of each file."""
    by_column = (
        split_records(with_header(files), ["header"], keep_empty_files=True)
        .select(
            "file_id", "fields", F.posexplode("header").alias("position", "column_name")
        )
        .withColumn("type_no", _narrowest_type(F.get("fields", "position")))
        .groupBy("file_id", (F.col("position") + 1).alias("column_no"), "column_name")
    )
    narrowest = F.min("type_no")
    widest = F.max("type_no")
    types_compatible = (widest < len(_NUMERIC_TYPES)) | (
        narrowest >= len(_NUMERIC_TYPES)
    )
    inferred_type = F.when(types_compatible, F.get(F.lit(_TYPES), widest)).otherwise(
        "string"
    )
    return by_column.agg(
        F.count("type_no").alias("filled_count"), inferred_type.alias("inferred_type")
    )
