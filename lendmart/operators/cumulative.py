"""Exact running totals over groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.sources.workspace import materialize

_SLICE = "_slice"


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_running_counts(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    count_cols: Sequence[str],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``<count>_before`` (the sum over the group's preceding rows) and ``<count>_total`` for each count column.

    A window partitioned by group would sort a whole group in one task. Instead, rows are range-partitioned into roughly
    equal sizes. Each partition computes its own running sum, offset by the totals of the preceding partitions.

    ``order_by`` must be unique within a group. Groups must be a small, fixed set of non-null values, such as feature
    names, because the partition totals (at most one row per group plus one per partition) are broadcast.
    """
    # Range boundaries are sampled. Materialize the rows so that both reads see the same partition IDs.
    partitioned_df = store(
        df.repartitionByRange(group_col, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    partition_totals_df = partitioned_df.groupBy(group_col, _SLICE).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = partition_totals_df.select(
        group_col,
        _SLICE,
        *(
            _sum_before(name, group_window.orderBy(_SLICE)).alias(f"{name}_offset")
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )
    partition_window = Window.partitionBy(_SLICE, group_col).orderBy(*order_by)
    return partitioned_df.join(F.broadcast(offsets_df), [group_col, _SLICE]).select(
        *df.columns,
        *(
            (F.col(f"{name}_offset") + _sum_before(name, partition_window)).alias(
                f"{name}_before"
            )
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )
