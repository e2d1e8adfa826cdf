"""Audits of gold-layer joins: dropped applications and join fan-out."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.features.lookup import SPINE_KEY, applications
from lendmart.features.views import APPLICATION_KEY, SNAPSHOT_KEY
from lendmart.functions.columns import all_of
from lendmart.labels.summary import summarize_loans
from lendmart.operators.reshape import union_tables


def _with_first_snapshot_dates(
    daily_df: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the customer's first snapshot date in a column named after each source, to rows unique per customer and day.

    This date alone determines whether a lookup matches, so the sources need no deduplication or sorting.
    """
    snapshot_dates = union_tables(
        df.select(SNAPSHOT_KEY).toDF("customer_id", name)
        for name, df in source_dfs.items()
    )
    first_dates = snapshot_dates.groupBy("customer_id").agg(
        *(F.min(name).alias(name) for name in source_dfs)
    )
    return daily_df.join(first_dates, "customer_id", "left")


def _is_covered(source_names: Iterable[str], date_col: str) -> Column:
    return F.coalesce(
        all_of(F.col(name) <= F.col(date_col) for name in source_names), F.lit(False)
    )


def explain_coverage(
    loans: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Report whether each application has a matching snapshot in each customer source, and the reason if not."""

    def lookup_status(first_snapshot_date: Column) -> Column:
        return (
            F.when(F.isnull("customer_id") | F.isnull("application_date"), "no_key")
            .when(first_snapshot_date <= F.col("application_date"), "found")
            .when(first_snapshot_date.isNotNull(), "later_only")
            .otherwise("none")
        )

    return _with_first_snapshot_dates(applications(loans), source_dfs).select(
        *SPINE_KEY,
        *(lookup_status(F.col(name)).alias(f"{name}_status") for name in source_dfs),
        _is_covered(source_dfs, "application_date").alias("in_feature_store"),
    )


def find_label_fanout(
    loans: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find (customer, start date) join keys with multiple labels and count their rows in the joined dataset."""
    labels = summarize_loans(loans).dropna(subset=APPLICATION_KEY)
    label_stats = labels.groupBy(APPLICATION_KEY).agg(
        F.count("*").alias("label_rows"),
        F.count_distinct("loan_id").alias("loan_count"),
        F.sum("default_flag").alias("default_rows"),
        (F.min("default_flag") != F.max("default_flag")).alias("conflicting"),
        F.bool_or("has_application").alias("applied"),
    )
    has_features = F.col("applied") & _is_covered(source_dfs, "loan_start_date")
    return (
        _with_first_snapshot_dates(label_stats.filter("label_rows > 1"), source_dfs)
        .withColumn("ml_rows", F.when(has_features, F.col("label_rows")).otherwise(0))
        .drop("applied", *source_dfs)
    )


def explain_attrition(
    loans: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count labels by ``outcome``: in the joined dataset, or dropped for a missing key, application or features.

    When features are missing, ``missing_sources`` lists the sources with no snapshot as of the loan start date. If
    dropped and retained labels have different default rates, models train on a biased sample.
    """
    grouped_labels = summarize_loans(loans).groupBy(APPLICATION_KEY)
    label_stats = grouped_labels.agg(
        F.count("*").alias("labels"),
        F.sum("default_flag").alias("defaults"),
        F.bool_or("has_application").alias("applied"),
    )
    outcome = (
        F.when(F.isnull("customer_id") | F.isnull("loan_start_date"), "no_key")
        .when(~F.col("applied"), "no_application")
        .when(~_is_covered(source_dfs, "loan_start_date"), "no_features")
        .otherwise("in_dataset")
    )
    missing_sources = F.concat_ws(
        ",",
        *(F.when(~_is_covered([name], "loan_start_date"), name) for name in source_dfs),
    )
    return (
        _with_first_snapshot_dates(label_stats, source_dfs)
        .groupBy(
            outcome.alias("outcome"),
            F.when(outcome == "no_features", missing_sources).alias("missing_sources"),
        )
        .agg(
            F.sum("labels").alias("label_rows"),
            F.sum("defaults").alias("default_count"),
        )
        .withColumn("default_rate", F.col("default_count") / F.col("label_rows"))
    )
