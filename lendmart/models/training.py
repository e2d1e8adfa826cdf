"""Training sets and numeric feature standardization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.features.dataset import default_count, row_count
from lendmart.features.views import (
    WEIGHT_COLUMN,
    LABEL,
    unpivot_numeric_features,
    numeric_feature_names,
)
from lendmart.functions.columns import as_array, double_array_literal
from lendmart.functions.numbers import is_finite
from lendmart.operators.moments import weighted_mean_std
from lendmart.sources.workspace import materialize

ROWS_PER_TASK = 5000


def coalesce_for_training(df: DataFrame, num_rows: int) -> DataFrame:
    """Coalesce small partitions to reduce task overhead in each solver iteration."""
    return df.coalesce(max(1, math.ceil(num_rows / ROWS_PER_TASK)))


@dataclass(frozen=True)
class FeatureScale:
    """The mean and population standard deviation of a feature's finite training values, or None if it has none."""

    feature_name: str
    mean: float | None
    deviation: float | None


def standardize_features(scales: Sequence[FeatureScale]) -> Column:
    """Return an array column of z-scores, using 0 for null or non-finite values and for constant features.

    Uses a single array transform because one expression per feature would generate too much code for the JVM to compile.
    """
    means = double_array_literal(scale.mean or 0.0 for scale in scales)
    stddevs = double_array_literal(scale.deviation or 0.0 for scale in scales)

    def standardize(value: Column, index: Column) -> Column:
        mean, stddev = means[index], stddevs[index]
        return F.when(
            (stddev > 0) & is_finite(value), (value - mean) / stddev
        ).otherwise(0.0)

    return F.transform(as_array(scale.feature_name for scale in scales), standardize)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows materialized for repeated reads, with weighted row and default counts."""

    rows: DataFrame
    row_count: int
    default_count: int

    @classmethod
    def store(cls, labelled_df: DataFrame) -> "TrainingSet":
        """Materialize the rows so that iterative training does not recompute them."""
        return cls.of_stored(materialize(labelled_df))

    @classmethod
    def of_stored(cls, labelled_df: DataFrame) -> "TrainingSet":
        """Wrap an already materialized DataFrame. The ``copies`` weight column defaults to 1 if absent."""
        weighted_df = (
            labelled_df
            if WEIGHT_COLUMN in labelled_df.columns
            else labelled_df.withColumn(WEIGHT_COLUMN, F.lit(1))
        )
        return cls(
            weighted_df,
            *weighted_df.agg(
                F.zeroifnull(row_count()), F.zeroifnull(default_count())
            ).first()
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.default_count < self.row_count

    def fit_scales(self) -> list[FeatureScale]:
        """Compute the weighted mean and standard deviation of each numeric feature, in column order."""
        stats_df = weighted_mean_std(
            unpivot_numeric_features(self.rows, [WEIGHT_COLUMN]),
            "feature_name",
            "value",
            WEIGHT_COLUMN,
        )
        scales_by_name = {
            name: FeatureScale(name, mean, stddev)
            for name, mean, stddev in stats_df.collect()
        }
        return [
            scales_by_name.get(name, FeatureScale(name, None, None))
            for name in numeric_feature_names(self.rows)
        ]

    def vectors(self, scales: Sequence[FeatureScale]) -> DataFrame:
        """Return each row's label, weight and standardized ``features`` vector as MLlib input."""
        features = array_to_vector(standardize_features(scales)).alias("features")
        return coalesce_for_training(self.rows, self.row_count).select(
            LABEL, WEIGHT_COLUMN, features
        )
