"""The scoring model: logistic regression on numeric and target-encoded categorical features, saved as two tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendmart.features.views import APPLICATION_KEY
from lendmart.models.categories import CategoryRates
from lendmart.models.logistic import LogisticModel
from lendmart.models.training import TrainingSet
from lendmart.sources.tables import write_table
from lendmart.sources.workspace import Scratch

SCORES_SCHEMA = "customer_id string, loan_start_date date, default_probability double"


@dataclass(frozen=True)
class Scorer:
    """Scores feature store rows directly, handling missing values and unseen categories."""

    categories: CategoryRates
    model: LogisticModel

    @classmethod
    def fit(cls, train_set: TrainingSet, scratch: Scratch) -> "Scorer | None":
        """Fit a scorer, or return None if either class is missing. Save it before ``scratch`` is cleaned up."""
        if not train_set.has_both_labels:
            return None
        category_rates = CategoryRates.fit(train_set, scratch)
        return cls(
            category_rates,
            LogisticModel.fit(category_rates.encode_set(train_set, scratch)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        category_rates = CategoryRates(spark.read.parquet(f"{path}/categories"))
        return cls(
            category_rates,
            LogisticModel.from_table(spark.read.parquet(f"{path}/weights")),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.categories.table, f"{path}/categories")
        write_table(self.model.as_table(spark), f"{path}/weights")

    def score(self, features_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Predict each application's probability of default. The input is read twice, so materialize it first."""
        encoded_df = self.categories.encode(features_df, scratch)
        return encoded_df.select(
            *APPLICATION_KEY, self.model.probability().alias("default_probability")
        )
