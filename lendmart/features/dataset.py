"""Training datasets that join features with labels.

Labels are counted per application before the feature join. A broker who originates a third of all loans on one day
is therefore a single weighted row in every statistic and model. Only the stored dataset expands weights into rows.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.features.lookup import attach_features
from lendmart.features.views import (
    APPLICATION_KEY,
    WEIGHT_COLUMN,
    LABEL,
    build_feature_views,
)
from lendmart.labels.summary import summarize_loans
from lendmart.operators.reshape import union_tables
from lendmart.operators.salting import (
    COPIES_PER_CHUNK,
    repeat_rows_without_shuffle,
    repeat_rows,
)


def _label_counts() -> Column:
    return F.array(*(F.count_if(F.col(LABEL) == label) for label in (0, 1))).alias(
        "label_counts"
    )


def with_label_counts(
    features: DataFrame,
    labels: DataFrame,
    filter_counts: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join feature store rows with ``label_counts``, the number of 0 and 1 labels per application.

    ``filter_counts`` is applied to the per-application counts before the join.
    """
    counts = labels.groupBy(APPLICATION_KEY).agg(_label_counts())
    return features.join(
        filter_counts(counts) if filter_counts else counts, APPLICATION_KEY
    )


def build_labelled_applications(
    silver: Mapping[str, DataFrame], selected_features: Collection[str] | None = None
) -> DataFrame:
    """Build the ``with_label_counts`` result directly from the silver tables, with one ledger scan and no join."""
    summary = summarize_loans(silver["loans"])
    outcomes = summary.groupBy(APPLICATION_KEY).agg(
        F.bool_or("has_application").alias("applied"), _label_counts()
    )
    return attach_features(
        outcomes.filter("applied").drop("applied"),
        build_feature_views(silver, selected_features),
    )


def to_weighted_rows(applications: DataFrame) -> DataFrame:
    """Return one row per application and observed label value, with its count as the ``copies`` weight."""
    by_label = applications.select(
        "*", F.posexplode("label_counts").alias(LABEL, WEIGHT_COLUMN)
    )
    return by_label.filter(F.col(WEIGHT_COLUMN) > 0).drop("label_counts")


def explode_labels(applications: DataFrame) -> DataFrame:
    """Expand the dataset to one row per label, so an application with two loans appears twice."""
    return repeat_rows(to_weighted_rows(applications), WEIGHT_COLUMN, APPLICATION_KEY)


def join_features_and_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the stored feature and label tables into one row per label. Features are shuffled once, for the join.

    Only skewed applications, with too many loans to expand in one task, are repartitioned. There is at most one of
    them per ``COPIES_PER_CHUNK`` labels, so their counts are broadcast.
    """
    is_skewed = F.array_max("label_counts") > COPIES_PER_CHUNK
    non_skewed = with_label_counts(
        features, labels, lambda counts: counts.filter(~is_skewed)
    )
    skewed = with_label_counts(
        features, labels, lambda counts: F.broadcast(counts.filter(is_skewed))
    )
    return union_tables(
        [
            repeat_rows_without_shuffle(to_weighted_rows(non_skewed), WEIGHT_COLUMN),
            explode_labels(skewed),
        ]
    )


def row_count() -> Column:
    """Return an aggregate expression for the number of rows a weighted dataset represents."""
    return F.sum(WEIGHT_COLUMN)


def default_count() -> Column:
    """Return an aggregate expression for the number of defaults a weighted dataset represents."""
    return F.sum(F.col(WEIGHT_COLUMN) * F.col(LABEL))


def weighted_row_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by ``copies``."""
    return F.sum(F.col(WEIGHT_COLUMN) * value) / row_count()
