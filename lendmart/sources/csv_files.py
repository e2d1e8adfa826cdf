"""Read a source's CSV exports from a single file or a directory of files with the same header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.catalog import METADATA_COLUMN_TYPES, Source
from lendmart.functions.columns import cache_per_context, quote


@cache_per_context
def _cast_to_int_strict(name: str) -> Column:
    value = F.col(name)
    int_value = value.try_cast("int")
    error_message = (
        f"{name} holds a number that is no 32-bit integer; infer the types instead"
    )
    return F.when(value.eqNullSafe(int_value), int_value).otherwise(
        F.raise_error(error_message)
    )


def read_source_csv(
    spark: SparkSession, path: str, source: Source, infer_types: bool = False
) -> DataFrame:
    """Read all records unchanged, matching columns by header name regardless of order or case.

    Columns that cleaning reads or repairs remain strings, so their types never depend on data quality. Extra columns
    are kept: measures as doubles, others as strings. With ``infer_types``, the types of measures and extra columns are
    inferred instead, which takes an additional pass over the data.

    A missing required column raises immediately. A file whose header differs from the first fails the job at read time,
    rather than producing misaligned columns. A measure that does not fit its declared type also fails the job.
    """
    detected_dtypes = spark.read.csv(path, header=True, inferSchema=infer_types).dtypes
    source.check_columns(name for name, _ in detected_dtypes)
    declared_types = {
        field.name: field.raw_type for field in source.fields
    } | METADATA_COLUMN_TYPES

    def build_column_ddl(header_name: str, detected_type: str) -> str:
        name = (
            header_name.lower()
            if header_name.lower() in declared_types
            else header_name
        )
        if source.is_measure(name):
            return f"{quote(name)} {detected_type if infer_types else 'double'}"
        return f"{quote(name)} {declared_types.get(name, detected_type)}"

    schema = ", ".join(build_column_ddl(*column) for column in detected_dtypes)
    df = spark.read.csv(path, schema=schema, header=True, enforceSchema=False)
    if infer_types:
        return df
    # Cast after reading: with an integer schema, the CSV reader silently returns null for both "3.0" and "1.5".
    return df.withColumns(
        {
            name: _cast_to_int_strict(name)
            for name in df.columns
            if declared_types.get(name) == "int"
        }
    )
