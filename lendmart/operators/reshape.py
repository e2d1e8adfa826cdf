"""Helpers for unioning tables and creating literal DataFrames to pad reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_named_tables(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables, prepending a column with the name of each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(name_col), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as report rows. Uses Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), names=struct_type.names), struct_type
    ).coalesce(1)
