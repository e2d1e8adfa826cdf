"""Target encoding of categorical features by observed default rate."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.features.dataset import default_count, row_count
from lendmart.features.views import (
    APPLICATION_KEY,
    WEIGHT_COLUMN,
    LABEL,
    categorical_feature_names,
)
from lendmart.functions.columns import as_struct, quote, quote_all
from lendmart.models.training import TrainingSet
from lendmart.operators.salting import with_salt
from lendmart.sources.workspace import Scratch

# Smoothing: each category gets this many pseudo-observations at the overall rate, to avoid overfitting rare ones.
PRIOR_ROWS = 50


@dataclass(frozen=True)
class CategoryRates:
    """Target encoder backed by a materialized ``table`` of excess default rates per feature and exact value.

    The excess rate is the smoothed default rate minus the overall rate. Dirty text can have unbounded cardinality,
    so the table is joined and never collected.
    """

    table: DataFrame

    @classmethod
    def fit(cls, train_set: TrainingSet, scratch: Scratch) -> "CategoryRates":
        """Compute excess rates for all string features except free text. Null is treated as its own category."""
        feature_names = quote_all(categorical_feature_names(train_set.rows))
        unpivoted_df = train_set.rows.unpivot(
            [LABEL, WEIGHT_COLUMN], feature_names, "feature_name", "value"
        )
        expected_defaults = row_count() * (
            train_set.default_count / train_set.row_count
        )
        excess_rate = (default_count() - expected_defaults) / (row_count() + PRIOR_ROWS)
        return cls(
            scratch.materialize(
                unpivoted_df.groupBy("feature_name", "value").agg(
                    excess_rate.alias("excess_rate")
                )
            )
        )

    def encode(self, df: DataFrame, scratch: Scratch) -> DataFrame:
        """Replace each category in a materialized DataFrame with its excess rate, or 0 if unseen in training.

        The join is salted because frequent values would be hot keys. Each rate is replicated for every salt that
        its value occurs with.
        """
        feature_names = categorical_feature_names(df)
        salted_df = with_salt(df, as_struct(APPLICATION_KEY))
        join_keys_df = salted_df.unpivot(
            "_salt", quote_all(feature_names), "_name", "_value"
        ).distinct()
        lookup_condition = (F.col("_name") == F.col("feature_name")) & F.equal_null(
            "_value", "value"
        )
        rates = join_keys_df.join(self.table, lookup_condition).selectExpr(
            "_name", "_value", "_salt AS _for_salt", "excess_rate"
        )
        rates = scratch.store(rates)
        for name in feature_names:
            feature_rates_df = rates.read().filter(F.col("_name") == name)
            join_condition = F.equal_null(quote(name), "_value") & (
                F.col("_salt") == F.col("_for_salt")
            )
            salted_df = (
                salted_df.join(feature_rates_df, join_condition, "left")
                .withColumn(name, F.zeroifnull("excess_rate"))
                .drop(*feature_rates_df.columns)
            )
        return salted_df.drop("_salt")

    def encode_set(self, dataset: TrainingSet, scratch: Scratch) -> TrainingSet:
        """Return an encoded copy of the dataset, materialized for iterative training."""
        return replace(
            dataset, rows=scratch.materialize(self.encode(dataset.rows, scratch))
        )
