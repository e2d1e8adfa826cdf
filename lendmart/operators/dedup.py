"""Deduplication by key, using a total order to choose which row to keep."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import cache_per_context, quote, quote_all


@cache_per_context
def _place(keys: tuple[str, ...], order_by: tuple[str, ...]) -> Column:
    # IDs share long prefixes. A leading hash lets the sort resolve most comparisons without reading the full rows.
    return F.row_number().over(
        Window.partitionBy(F.hash(*keys), *keys).orderBy(
            *map(F.desc, quote_all(order_by))
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row that ranks highest on ``order_by``. Null keys compare equal.

    Spark plans this as a window group limit on both sides of the shuffle: each map task emits one row per key, so hot
    keys do not cause skew.
    """
    return (
        df.withColumn("_place", _place(tuple(keys), tuple(order_by)))
        .filter("_place = 1")
        .drop("_place")
    )


@cache_per_context
def _mask_unwanted_rows(names: tuple[str, ...]) -> dict[str, Column]:
    return {name: F.when(F.col("_wanted"), F.col(quote(name))) for name in names}


def latest_per_key_where(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], wanted: Column
) -> DataFrame:
    """Return the rows of ``latest_per_key`` that satisfy the predicate ``wanted``.

    The filter cannot be pushed down, because a row that fails it may supersede one that passes. Such a row needs only
    its key and ordering columns, so its other columns are set to null before the sort and shuffle.
    """
    value_cols = tuple(name for name in df.columns if name not in (*keys, *order_by))
    masked_df = df.withColumn("_wanted", wanted).withColumns(
        _mask_unwanted_rows(value_cols)
    )
    return latest_per_key(masked_df, keys, order_by).filter("_wanted").drop("_wanted")
