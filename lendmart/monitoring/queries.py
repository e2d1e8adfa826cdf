"""Entry points that run the monitoring reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import CUSTOMER_SOURCES, FINANCIALS
from lendmart.features.known import compare_with_known
from lendmart.features.stored import feature_rows, load_weighted_dataset
from lendmart.features.views import RATIOS
from lendmart.inputs import Inputs
from lendmart.monitoring.accounts import estimate_active_customers, find_heavy_hitters
from lendmart.monitoring.distributions import (
    estimate_percentiles,
    measure_category_drift,
    measure_drift,
    profile_features,
)
from lendmart.monitoring.predictiveness import (
    SEGMENT_FEATURES,
    correlate_features,
    default_rates_by_decile,
    default_rates_by_list_entry,
    default_rates_by_segment,
    compute_feature_auc_ks,
    compute_weight_of_evidence,
)
from lendmart.periods import BASELINE_YEAR


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing counts, distinct counts and summary statistics for every column of the feature store."""
    return profile_features(feature_rows(Inputs(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every numeric feature, to assess outliers and cleaning thresholds."""
    return estimate_percentiles(feature_rows(Inputs(spark, data_dir)))


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Report the quarterly drift of each numeric feature relative to the baseline year's applicants."""
    return measure_drift(feature_rows(Inputs(spark, data_dir)), baseline_year)


def category_drift(
    spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Report each categorical feature's drift from the baseline year and its share of rows with unseen categories."""
    return measure_category_drift(feature_rows(Inputs(spark, data_dir)), baseline_year)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each training feature differs from the value available at scoring time."""
    inputs = Inputs(spark, data_dir)
    return compare_with_known(
        feature_rows(inputs), inputs.all_records(CUSTOMER_SOURCES)
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default rates by occupation, credit mix and age band, with all subtotals."""
    return default_rates_by_segment(
        load_weighted_dataset(Inputs(spark, data_dir), needed=SEGMENT_FEATURES)
    )


def default_rate_by_other_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default rates by each type of other credit listed as free text in the applicant's credit report."""
    labelled_df = load_weighted_dataset(
        Inputs(spark, data_dir), needed=["other_credit"]
    )
    FINANCIALS.check_columns(labelled_df.columns, ["other_credit"])
    return default_rates_by_list_entry(labelled_df, "other_credit")


def ratio_decile_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default rates by exact decile of each affordability ratio."""
    labelled_df = load_weighted_dataset(Inputs(spark, data_dir), needed=RATIOS)
    return default_rates_by_decile(labelled_df, list(RATIOS)).withColumnRenamed(
        "feature_name", "ratio_name"
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weight of evidence per scorecard bin and the information value of every numeric feature."""
    return compute_weight_of_evidence(load_weighted_dataset(Inputs(spark, data_dir)))


def feature_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each numeric feature alone separates defaulted from non-defaulted loans (AUC and KS)."""
    return compute_feature_auc_ks(load_weighted_dataset(Inputs(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations of the numeric features and the label, to find redundant and predictive features."""
    return correlate_features(load_weighted_dataset(Inputs(spark, data_dir)))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per source and month, over three months and across all sources."""
    return estimate_active_customers(Inputs(spark, data_dir).all_records())


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate share of a source, such as brokers and shared logins."""
    return find_heavy_hitters(Inputs(spark, data_dir).all_raw())
