"""Batch feature jobs that run against a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_SOURCES,
    FINANCIALS,
    LOANS,
    Source,
)
from lendmart.features.dataset import build_labelled_applications, explode_labels
from lendmart.features.history import compute_recent_activity, compute_repayment_history
from lendmart.features.known import features_as_known
from lendmart.features.lookup import (
    application_features,
    applications,
    attach_snapshot,
    count_applications,
    build_fresh_application_features,
)
from lendmart.features.profiles import build_current_profiles, build_monthly_profiles
from lendmart.features.trends import compute_borrowing_velocity, compute_credit_trends
from lendmart.features.validity import build_validity_periods
from lendmart.features.views import RATIOS, SNAPSHOT_KEY, feature_names, with_ratios
from lendmart.features.watchlist import build_early_warning_dataset
from lendmart.inputs import Inputs
from lendmart.periods import HISTORY_START, LAST_BACKFILL_MONTH, REPORTING_DATE
from lendmart.privacy import write_gold_table
from lendmart.sources.workspace import Scratch, new_temp_path

log = logging.getLogger(__name__)


def feature_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the feature store, with the latest features dated on or before each application."""
    features = application_features(Inputs(spark, data_dir).for_lookups())
    log.info("the feature store has %d features", len(feature_names(features)))
    return write_gold_table(
        features, target or new_temp_path(spark, "feature-store")
    ).read()


def feature_store_as_known(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write features for each application using only records loaded by the application date."""
    inputs = Inputs(spark, data_dir)
    features = features_as_known(
        inputs.openings(), inputs.all_records(CUSTOMER_SOURCES)
    )
    return write_gold_table(
        features, target or new_temp_path(spark, "features-as-known")
    ).read()


def ml_ready_dataset(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the training dataset, joining each application's features with the label of each of its loans."""
    dataset = explode_labels(
        build_labelled_applications(Inputs(spark, data_dir).all_silver())
    )
    return write_gold_table(
        dataset, target or new_temp_path(spark, "ml-ready-dataset")
    ).read()


def application_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan applications that form the spine for point-in-time feature lookups."""
    return count_applications(Inputs(spark, data_dir).openings())


def _snapshots_at_applications(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    silver = Inputs(spark, data_dir).for_lookups([source])
    return attach_snapshot(applications(silver["loans"]), silver[source.name], source)


def asof_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream snapshot as of each application date."""
    return _snapshots_at_applications(spark, data_dir, CLICKSTREAM)


def asof_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer attributes as of each application date, excluding name and SSN."""
    return _snapshots_at_applications(spark, data_dir, ATTRIBUTES)


def asof_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit report and its ratios as of each application date."""
    return _snapshots_at_applications(spark, data_dir, FINANCIALS)


def asof_with_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for every application from fresh snapshots only, with nulls where a source has none."""
    return build_fresh_application_features(Inputs(spark, data_dir).for_lookups())


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five affordability ratios for each credit report."""
    return with_ratios(Inputs(spark, data_dir).silver(FINANCIALS)).select(
        *SNAPSHOT_KEY, *RATIOS
    )


def latest_customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the latest features for each customer."""
    return build_current_profiles(
        Inputs(spark, data_dir).all_records(CUSTOMER_SOURCES), as_of
    )


def monthly_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_month: date = HISTORY_START,
    last_month: date = LAST_BACKFILL_MONTH,
) -> DataFrame:
    """Write the features of all customers as of each past month start, partitioned by date."""
    profiles = build_monthly_profiles(
        Inputs(spark, data_dir).all_records(CUSTOMER_SOURCES), first_month, last_month
    )
    return write_gold_table(
        profiles, target or new_temp_path(spark, "monthly-features"), ["as_of_date"]
    ).read()


def attribute_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer attributes as SCD Type 2 validity periods."""
    return build_validity_periods(Inputs(spark, data_dir).silver(ATTRIBUTES))


def clickstream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average clickstream measures over the 90 days up to each application."""
    silver = Inputs(spark, data_dir).for_lookups([CLICKSTREAM])
    return compute_recent_activity(silver["loans"], silver["clickstream"])


def prior_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's repayment history on prior loans as of the application date."""
    return compute_repayment_history(Inputs(spark, data_dir).silver(LOANS, ["balance"]))


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's borrowing over the last week, month and year to detect loan stacking."""
    return compute_borrowing_velocity(Inputs(spark, data_dir).openings())


def financial_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in income, debt, late payments and inquiries between each applicant's last two credit reports."""
    silver = Inputs(spark, data_dir).for_lookups([FINANCIALS])
    return compute_credit_trends(silver["loans"], silver["financials"])


def early_warning_dataset(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write each installment of an active loan with its features and a label for default within three months."""
    silver = Inputs(spark, data_dir).all_silver()
    LOANS.check_columns(silver["loans"].columns, ["balance"])
    with Scratch(spark) as scratch:
        dataset = build_early_warning_dataset(silver, scratch, as_of)
        return write_gold_table(
            dataset, target or new_temp_path(spark, "early-warning-dataset")
        ).read()
