"""Batch labeling jobs that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import LOANS
from lendmart.inputs import Inputs
from lendmart.labels.summary import (
    label_by_horizon,
    label_rows,
    summarize_loans,
    sweep_thresholds,
)
from lendmart.labels.timing import first_defaults
from lendmart.privacy import write_gold_table
from lendmart.sources.workspace import new_temp_path


def label_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each loan's default label and write the label store."""
    labels = label_rows(summarize_loans(Inputs(spark, data_dir).silver(LOANS)))
    return write_gold_table(
        labels, target or new_temp_path(spark, "label-store")
    ).read()


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repayment metrics used to label each loan."""
    return summarize_loans(Inputs(spark, data_dir).silver(LOANS)).drop(
        "has_application"
    )


def windowed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labels from the first 3, 6 and 12 installments of each loan."""
    return label_by_horizon(Inputs(spark, data_dir).silver(LOANS))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the default rate and individual labels to the rule's two thresholds."""
    return sweep_thresholds(summarize_loans(Inputs(spark, data_dir).silver(LOANS)))


def first_default_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and cause of each defaulted loan's first default."""
    return first_defaults(Inputs(spark, data_dir).silver(LOANS))
