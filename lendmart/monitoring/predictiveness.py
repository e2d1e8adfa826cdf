"""Metrics of how well features predict default. All functions take the compact dataset, weighted by ``copies``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.features.dataset import default_count, row_count
from lendmart.features.views import (
    WEIGHT_COLUMN,
    LABEL,
    age_band,
    unpivot_numeric_features,
    numeric_feature_names,
    pad_missing_features,
)
from lendmart.functions.numbers import sum_or_zero
from lendmart.operators.cumulative import with_running_counts
from lendmart.operators.moments import pairwise_correlations
from lendmart.operators.separation import compute_auc_ks

SEGMENT_FEATURES = ("occupation", "credit_mix", "age")


def default_rates_by_segment(labelled_df: DataFrame) -> DataFrame:
    """Compute default rates by occupation, credit mix and ten-year age band, with all subtotals.

    ``total_level`` is the grouping ID, with one bit per rolled-up dimension, to distinguish subtotals from null values.
    """
    banded_df = labelled_df.withColumn("age_band", age_band())
    cube_df = banded_df.cube("occupation", "credit_mix", "age_band").agg(
        row_count().alias("row_count"),
        default_count().alias("default_count"),
        (default_count() / row_count()).alias("default_rate"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.grouping_id().cast("int").alias("total_level"),
    )
    return cube_df.select("total_level", *cube_df.columns[:-1])


def default_rates_by_list_entry(labelled_df: DataFrame, feature_col: str) -> DataFrame:
    """Compute default rates for each ``entry`` of a comma- or semicolon-delimited free-text feature.

    Entries are lowercased and trimmed. A row counts once per distinct entry, or under null if it has none.
    """
    entries = F.transform(
        F.split(F.lower(feature_col), "[,;]"), lambda entry: F.trim(entry)
    )
    exploded_df = labelled_df.withColumn(
        "entry", F.explode_outer(F.array_remove(F.array_distinct(entries), ""))
    )
    return exploded_df.groupBy("entry").agg(
        row_count().alias("row_count"),
        default_count().alias("default_count"),
        (default_count() / row_count()).alias("default_rate"),
    )


def default_rates_by_decile(
    labelled_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute default rates by exact decile of each given feature. Ties share a decile; missing values get decile 0."""
    long_df = unpivot_numeric_features(
        labelled_df, [LABEL, WEIGHT_COLUMN], feature_cols
    )
    is_missing = F.isnull("value")
    counts_df = long_df.groupBy("feature_name", "value").agg(
        row_count().alias("n"),
        default_count().alias("defaults"),
        F.when(is_missing, 0).otherwise(row_count()).alias("finite"),
    )
    ranked_df = with_running_counts(counts_df, "feature_name", ["value"], ["finite"])
    decile = F.when(is_missing, 0).otherwise(
        F.expr("1 + 10 * finite_before DIV finite_total")
    )
    return ranked_df.groupBy("feature_name", decile.cast("int").alias("decile")).agg(
        F.sum("n").alias("row_count"),
        F.sum("defaults").alias("default_count"),
        (F.sum("defaults") / F.sum("n")).alias("default_rate"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_weight_of_evidence(labelled_df: DataFrame) -> DataFrame:
    """Compute the weight of evidence (WoE) per decile bin and the information value of every numeric feature.

    A bin's WoE is the log of the ratio of its share of non-defaults to its share of defaults. Both counts are smoothed
    by adding 0.5 in every bin, which keeps the WoE of a single-class bin finite.
    """
    feature_window = Window.partitionBy("feature_name")
    defaults = F.col("default_count")

    def compute_smoothed_share(count: Column) -> Column:
        return (count + 0.5) / F.sum(count + 0.5).over(feature_window)

    good_share = F.col("sound_share")
    bad_share = F.col("default_share")
    return (
        default_rates_by_decile(labelled_df, numeric_feature_names(labelled_df))
        .withColumns(
            {
                "sound_share": compute_smoothed_share(F.col("row_count") - defaults),
                "default_share": compute_smoothed_share(defaults),
            }
        )
        .withColumn("weight_of_evidence", F.ln(good_share / bad_share))
        .withColumn(
            "information_value",
            F.sum((good_share - bad_share) * F.col("weight_of_evidence")).over(
                feature_window
            ),
        )
        .drop("sound_share", "default_share")
    )


def compute_feature_auc_ks(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact AUC and KS statistic of every numeric feature as a default score, over its finite values."""
    metrics_df = compute_auc_ks(
        unpivot_numeric_features(labelled_df, [LABEL, WEIGHT_COLUMN]),
        "feature_name",
        "value",
        LABEL,
        WEIGHT_COLUMN,
    )
    padded_df = pad_missing_features(metrics_df, numeric_feature_names(labelled_df))
    return padded_df.groupBy("feature_name").agg(
        sum_or_zero("positives").alias("default_count"),
        sum_or_zero("negatives").alias("sound_count"),
        F.max("auc").alias("auc"),
        F.max("ks").alias("ks"),
    )


def correlate_features(labelled_df: DataFrame) -> DataFrame:
    """Compute the correlations of all numeric features with each other and with the label."""
    return pairwise_correlations(
        labelled_df, [*numeric_feature_names(labelled_df), LABEL], WEIGHT_COLUMN
    )
