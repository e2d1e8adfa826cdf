"""Single-pass weighted means, standard deviations and correlations.

Raw sums of squares suffer catastrophic cancellation when values are far from zero. Each chunk of data is therefore
centred on its own mean, and the partial moments are merged following Chan, Golub and LeVeque, "Updating formulae and a
pairwise algorithm for computing sample variances" (1979).
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import quote_all
from lendmart.operators.reshape import create_literal_df, union_tables

_PAIR_MOMENTS = ("weight", "mean_a", "mean_b", "spread_a", "spread_b", "co_spread")


def _pooled_mean(mean_col: str, *group_cols: str) -> Column:
    """Return the weighted mean of a group's partial means as a window expression. Exact if they are all equal."""
    group_window = Window.partitionBy(*group_cols)
    weight = F.col("weight")
    min_mean = F.min(mean_col).over(group_window)
    max_mean = F.max(mean_col).over(group_window)
    weighted_mean = F.try_divide(
        F.sum(weight * F.col(mean_col)).over(group_window),
        F.sum(weight).over(group_window),
    )
    return F.when(min_mean == max_mean, min_mean).otherwise(weighted_mean)


def weighted_mean_std(
    df: DataFrame, group_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the frequency-weighted ``mean_value`` and population ``std_value`` of non-null values per group.

    Partial aggregates are computed over rows of equal weight. A constant group has a standard deviation of exactly 0.
    """
    non_null_df = df.filter(F.isnotnull(value_col))
    partials_df = non_null_df.groupBy(group_col, weight_col).agg(
        F.sum(weight_col).alias("weight"),
        F.avg(value_col).alias("mean"),
        F.var_pop(value_col).alias("variance"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    centred_df = partials_df.withColumn("centre", _pooled_mean("mean", group_col))
    is_constant = F.min("lowest") == F.max("highest")
    variance = F.expr("sum(weight * (variance + pow(mean - centre, 2))) / sum(weight)")
    return centred_df.groupBy(group_col).agg(
        F.when(is_constant, F.min("lowest"))
        .otherwise(F.max("centre"))
        .alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("std_value"),
    )


def _pair_moments_by_partition(
    df: DataFrame, columns: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute per-partition central moments for each pair of column indices ``a < b``."""
    num_cols = len(columns)
    output_cols = ["a", "b", *_PAIR_MOMENTS]

    # Nested so that they are pickled by value and executors do not need this package installed.
    def compute_batch_moments(values, weights):
        is_finite = np.isfinite(values)
        values = np.where(is_finite, values, 0.0)
        moments = []
        for a in range(num_cols - 1):
            both_finite = is_finite[a] & is_finite[a + 1 :]
            pair_weights = both_finite * weights
            total_weight = pair_weights.sum(axis=1)
            # Shift by an observed value so that a constant column has exactly zero variance.
            first_valid = both_finite.argmax(axis=1)
            origin_a = values[a, first_valid]
            origin_b = values[np.arange(a + 1, num_cols), first_valid]
            x, y = values[a] - origin_a[:, None], values[a + 1 :] - origin_b[:, None]
            shift_a = np.einsum("ij,ij->i", pair_weights, x) / np.where(
                total_weight > 0, total_weight, 1
            )
            shift_b = np.einsum("ij,ij->i", pair_weights, y) / np.where(
                total_weight > 0, total_weight, 1
            )
            x -= shift_a[:, None]
            y -= shift_b[:, None]
            second_moments = [
                np.einsum("ij,ij,ij->i", pair_weights, p, q)
                for p, q in ((x, x), (y, y), (x, y))
            ]
            moments.append(
                np.stack(
                    [
                        total_weight,
                        origin_a + shift_a,
                        origin_b + shift_b,
                        *second_moments,
                    ]
                )
            )
        return np.concatenate(moments, axis=1)

    def merge_moments(acc, new):
        total_weight = acc[0] + new[0]
        weight_ratio = new[0] / np.where(total_weight > 0, total_weight, 1)
        delta_a, delta_b = new[1:3] - acc[1:3]
        means = acc[1:3] + weight_ratio * np.stack([delta_a, delta_b])
        second_moments = (
            acc[3:]
            + new[3:]
            + acc[0]
            * weight_ratio
            * np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
        )
        return np.select(
            [acc[0] == 0, new[0] == 0],
            [new, acc],
            np.vstack([total_weight, means, second_moments]),
        )

    def compute_partition_moments(batches):
        a, b = np.triu_indices(num_cols, 1)
        moments = np.zeros((len(output_cols) - 2, len(a)))
        for batch in batches:
            matrix = np.stack(
                [
                    column.to_numpy(zero_copy_only=False).astype(float)
                    for column in batch.columns
                ]
            )
            moments = merge_moments(
                moments, compute_batch_moments(matrix[:-1], matrix[-1])
            )
        yield pa.record_batch(
            [a.astype(np.int32), b.astype(np.int32), *moments], names=output_cols
        )

    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _PAIR_MOMENTS)
    return df.selectExpr(*quote_all([*columns, weight_col])).mapInArrow(
        compute_partition_moments, schema
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute the weighted Pearson correlation of each column pair, in name order, over rows where both are finite.

    The result is null if either column is constant on those rows. Spark's ``corr`` does not support weights, and a
    thousand such aggregates would exceed codegen limits, so each task uses NumPy to reduce its rows to one per pair.
    """
    columns = sorted(columns)
    zero_weight_pairs = [(a, b, 0.0) for a, b in combinations(range(len(columns)), 2)]
    all_pairs_df = create_literal_df(
        df.sparkSession, zero_weight_pairs, "a int, b int, weight double"
    )
    partials_df = union_tables(
        [
            all_pairs_df,
            _pair_moments_by_partition(df, columns, weight_col).filter("weight > 0"),
        ]
    )
    centred_df = partials_df.withColumns(
        {
            f"gap_{side}": F.col(f"mean_{side}")
            - _pooled_mean(f"mean_{side}", "a", "b")
            for side in ("a", "b")
        }
    )
    pooled_df = centred_df.groupBy("a", "b").agg(
        F.sum("weight").cast("bigint").alias("pair_rows"),
        F.expr("sum(spread_a + weight * gap_a * gap_a)").alias("spread_a"),
        F.expr("sum(spread_b + weight * gap_b * gap_b)").alias("spread_b"),
        F.expr("sum(co_spread + weight * gap_a * gap_b)").alias("co_spread"),
    )
    column_names = F.lit(columns)
    return pooled_df.select(
        F.get(column_names, "a").alias("column_a"),
        F.get(column_names, "b").alias("column_b"),
        "pair_rows",
        F.try_divide("co_spread", F.sqrt("spread_a") * F.sqrt("spread_b")).alias(
            "correlation"
        ),
    )
