"""Calibration, cutoff and fairness reports. Each takes a weighted dataset with a ``probability`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.features.dataset import default_count, weighted_row_mean, row_count
from lendmart.features.views import WEIGHT_COLUMN, LABEL, age_band
from lendmart.functions.numbers import sum_or_zero


def compute_calibration_curve(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed default rates in equal-width probability bins, numbered from 1."""
    probability = F.col("probability")
    bin_number = F.least((probability * num_bins).cast("int") + 1, F.lit(num_bins))
    return scored_df.groupBy(bin_number.alias("band")).agg(
        row_count().alias("row_count"),
        default_count().alias("default_count"),
        weighted_row_mean(probability).alias("mean_probability"),
        weighted_row_mean(F.col(LABEL)).alias("default_rate"),
    )


def compare_cutoffs(scored_df: DataFrame, num_cutoffs: int = 20) -> DataFrame:
    """Compute approvals and defaults avoided at evenly spaced cutoffs, declining probabilities at or above each.

    The last cutoff, 1, approves everyone. Rows are pre-aggregated into bins before being exploded across cutoffs.
    """
    bins_df = compute_calibration_curve(scored_df, num_cutoffs).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(num_cutoffs)))
    )
    is_approved = F.col("band") <= F.col("step")
    approved_count, approved_defaults = (
        sum_or_zero(column, where=is_approved)
        for column in ("row_count", "default_count")
    )
    return bins_df.groupBy((F.col("step") / num_cutoffs).alias("cutoff")).agg(
        approved_count.alias("approved_rows"),
        (approved_count / F.sum("row_count")).alias("approval_rate"),
        F.try_divide(approved_defaults, approved_count).alias("default_rate"),
        (1 - F.try_divide(approved_defaults, F.sum("default_count"))).alias(
            "share_of_defaults_avoided"
        ),
    )


def compare_age_bands(
    scored_df: DataFrame, cutoffs: Sequence[float] = (0.2, 0.35, 0.5)
) -> DataFrame:
    """Compute the approval rate and false positive rate (good loans declined) per cutoff and ten-year age band.

    ``impact_ratio`` is a band's approval rate divided by the highest at that cutoff; below 0.8 it usually warrants a
    disparate impact review. Cleaning bounds ages to a plausible range, so each cutoff has at most ten bands.
    """
    is_approved = F.col("probability") < F.col("cutoff")
    is_non_default = F.col(LABEL) == 0
    non_defaults = sum_or_zero(WEIGHT_COLUMN, where=is_non_default)
    false_positives = sum_or_zero(WEIGHT_COLUMN, where=is_non_default & ~is_approved)
    exploded_df = scored_df.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    bands_df = exploded_df.groupBy("cutoff", age_band().alias("age_band")).agg(
        row_count().alias("row_count"),
        weighted_row_mean(is_approved.cast("int")).alias("approval_rate"),
        F.try_divide(false_positives, non_defaults).alias("sound_declined_rate"),
    )
    max_approval_rate = F.max("approval_rate").over(Window.partitionBy("cutoff"))
    return bands_df.withColumn(
        "impact_ratio", F.try_divide("approval_rate", max_approval_rate)
    )
