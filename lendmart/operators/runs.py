"""Gaps-and-islands grouping of consecutive rows with equal values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_runs(
    df: DataFrame,
    key: str,
    date_col: str,
    value_cols: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run, using null-safe equality.

    Each run has its values, a 1-based ``run_no``, ``first_day``, ``last_day``, ``next_day`` (the start of the next run,
    null for the last), ``run_rows`` and any extra ``aggregates``. Rows with a null key or date are dropped.

    The input must have one row per key and day, so the date range bounds the rows per key. All steps share one shuffle.
    """
    day_window = Window.partitionBy(key).orderBy(date_col)
    value_struct = F.struct(*value_cols)
    flagged_df = df.dropna(subset=[key, date_col]).withColumns(
        {
            "_starts_run": ~value_struct.eqNullSafe(
                F.lag(value_struct).over(day_window)
            ),
            "_next_day": F.lead(date_col).over(day_window),
        }
    )
    numbered_df = flagged_df.withColumn(
        "run_no", F.count_if("_starts_run").over(day_window).cast("int")
    )
    return numbered_df.groupBy(key, "run_no", *value_cols).agg(
        F.min(date_col).alias("first_day"),
        F.max(date_col).alias("last_day"),
        F.max_by("_next_day", date_col).alias("next_day"),
        F.count("*").alias("run_rows"),
        *aggregates,
    )
