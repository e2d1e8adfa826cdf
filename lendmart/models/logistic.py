"""An explainable default risk model: ridge logistic regression on standardized numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.features.views import APPLICATION_KEY, WEIGHT_COLUMN, LABEL
from lendmart.functions.columns import double_array_literal, struct_of
from lendmart.functions.numbers import array_sum
from lendmart.models.training import FeatureScale, TrainingSet, standardize_features
from lendmart.operators.reshape import create_literal_df

# L2 regularization strength. The objective is mean log loss + RIDGE_PENALTY * sum of squared weights.
RIDGE_PENALTY = 0.005

INTERCEPT = "intercept"
WEIGHTS_SCHEMA = (
    "feature_name string, mean_value double, std_value double, weight double"
)
REASONS_SCHEMA = "customer_id string, loan_start_date date, place int, feature_name string, contribution double"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. The log-odds of default are the intercept plus the weighted sum of standardized features."""

    scales: Sequence[FeatureScale]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, train_set: TrainingSet) -> "LogisticModel | None":
        """Fit the model, or return None if the training set does not contain both classes."""
        if not train_set.has_both_labels:
            return None
        scales = train_set.fit_scales()
        # MLlib halves its penalty, hence the factor of two.
        estimator = LogisticRegression(
            labelCol=LABEL,
            weightCol=WEIGHT_COLUMN,
            regParam=2 * RIDGE_PENALTY,
            standardization=False,
            maxIter=500,
        )
        model = estimator.fit(train_set.vectors(scales))
        return cls(scales, model.coefficients.toArray().tolist(), model.intercept)

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LogisticModel":
        """Load a model from the output of ``as_table``."""
        rows = {row.feature_name: row for row in weights_df.collect()}
        intercept = rows.pop(INTERCEPT).weight
        scales = [
            FeatureScale(name, row.mean_value, row.std_value)
            for name, row in rows.items()
        ]
        return cls(scales, [row.weight for row in rows.values()], intercept)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its mean, standard deviation and weight, plus an intercept row."""
        rows = [
            (s.feature_name, s.mean, s.deviation, weight)
            for s, weight in zip(self.scales, self.weights)
        ]
        return create_literal_df(
            spark, [*rows, (INTERCEPT, None, None, self.intercept)], WEIGHTS_SCHEMA
        )

    def contributions(self) -> Column:
        """Return an array column of per-feature contributions to the log-odds."""
        return F.zip_with(
            standardize_features(self.scales),
            double_array_literal(self.weights),
            lambda value, weight: value * weight,
        )

    def probability(self) -> Column:
        """Return the predicted probability of default as a column."""
        return 1 / (1 + F.exp(-(self.intercept + array_sum(self.contributions()))))

    def reasons(self, features_df: DataFrame, top_n: int = 3) -> DataFrame:
        """Return each application's top features by risk contribution, breaking ties by name. Requires no shuffle."""
        feature_names = F.lit([scale.feature_name for scale in self.scales])
        reasons = F.zip_with(
            self.contributions(),
            feature_names,
            lambda contribution, name: struct_of(relief=-contribution, name=name),
        )
        top_reasons = F.slice(F.sort_array(reasons), 1, top_n)
        return features_df.select(
            *APPLICATION_KEY, F.posexplode(top_reasons).alias("position", "reason")
        ).select(
            *APPLICATION_KEY,
            (F.col("position") + 1).alias("place"),
            F.col("reason.name").alias("feature_name"),
            (0.0 - F.col("reason.relief")).alias("contribution"),
        )
