"""Point-in-time backtesting of the default risk model."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import PERSONAL_COLUMNS, SOURCES, Source
from lendmart.cleaning.steps import (
    clean_records,
    mark_duplicate_candidates,
    deduplicate_candidates,
)
from lendmart.features.dataset import (
    default_count,
    build_labelled_applications,
    weighted_row_mean,
    row_count,
    to_weighted_rows,
)
from lendmart.features.views import (
    WEIGHT_COLUMN,
    LABEL,
    build_feature_views,
    numeric_feature_names,
)
from lendmart.functions.numbers import sum_or_zero
from lendmart.incremental.deliveries import loaded_between
from lendmart.models.logistic import LogisticModel
from lendmart.models.training import TrainingSet
from lendmart.operators.reshape import create_literal_df, union_tables
from lendmart.operators.separation import compute_auc_ks
from lendmart.parallel import map_concurrently, run_concurrently
from lendmart.periods import BACKTEST_YEAR
from lendmart.sources.workspace import Scratch, materialize

_COUNT_COLUMNS = ("train_rows", "train_defaults", "test_rows", "test_defaults")


def _build_point_in_time_dataset(
    records: Mapping[Source, DataFrame], as_of: date | None
) -> DataFrame:
    """Build the labelled dataset as of the given date, excluding corrections and installments loaded later."""
    snapshots = {
        source.name: deduplicate_candidates(loaded_between(df, end=as_of), source)
        for source, df in records.items()
    }
    feature_names = {
        name
        for view in build_feature_views(snapshots).values()
        for name in numeric_feature_names(view)
    }
    return to_weighted_rows(build_labelled_applications(snapshots, feature_names))


def _score_quarter(
    labelled_df: DataFrame, start: date, model: LogisticModel | None
) -> DataFrame:
    """Return a quarter's labels and weights with the predicted ``probability`` (null if there is no model)."""
    probability = model.probability() if model else F.lit(None).cast("double")
    quarter_df = labelled_df.filter(F.trunc("loan_start_date", "quarter") == start)
    return quarter_df.select(
        F.lit(start).alias("quarter_start"),
        LABEL,
        WEIGHT_COLUMN,
        probability.alias("probability"),
    )


def _evaluate_quarters(train_counts_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Combine each quarter's training counts with its test counts, AUC and Brier score."""
    test_metrics_df = scored_df.groupBy("quarter_start").agg(
        row_count().alias("test_rows"),
        default_count().alias("test_defaults"),
        weighted_row_mean((F.col("probability") - F.col(LABEL)) ** 2).alias("brier"),
    )
    metrics_df = union_tables(
        [
            train_counts_df,
            test_metrics_df,
            compute_auc_ks(
                scored_df, "quarter_start", "probability", LABEL, WEIGHT_COLUMN
            ),
        ]
    )
    return metrics_df.groupBy("quarter_start").agg(
        *(sum_or_zero(column).alias(column) for column in _COUNT_COLUMNS),
        F.max("auc").alias("auc"),
        F.when(F.max("auc").isNotNull(), F.max("brier")).alias("brier"),
    )


def backtest_by_quarter(
    raw_tables: Mapping[str, DataFrame], year: int = BACKTEST_YEAR
) -> DataFrame:
    """Train at the start of each quarter and evaluate against the final labels of that quarter's applications.

    ``auc`` and ``brier`` are null unless the training and test sets each contain both classes.
    """
    spark = raw_tables["loans"].sparkSession
    quarter_starts = [date(year, month, 1) for month in (1, 4, 7, 10)]

    def materialize_source(source: Source) -> tuple[Source, DataFrame]:
        cleaned_df = clean_records(raw_tables[source.name], source).drop(
            *PERSONAL_COLUMNS
        )
        return source, scratch.materialize(
            mark_duplicate_candidates(cleaned_df, source)
        )

    def train(start: date) -> tuple[TrainingSet, LogisticModel | None]:
        train_df = _build_point_in_time_dataset(records, start).filter(
            F.col("loan_start_date") < start
        )
        train_set = TrainingSet.of_stored(scratch.materialize(train_df))
        return train_set, LogisticModel.fit(train_set)

    def build_test_df() -> DataFrame:
        return materialize(
            _build_point_in_time_dataset(records, None).filter(
                F.year("loan_start_date") == year
            )
        )

    with Scratch(spark) as scratch:
        records = dict(map_concurrently(spark, materialize_source, SOURCES))
        fit_results, test_df = run_concurrently(
            spark, lambda: map_concurrently(spark, train, quarter_starts), build_test_df
        )
    train_sets, models = zip(*fit_results)
    train_counts = [
        (start, train_set.row_count, train_set.default_count)
        for start, train_set in zip(quarter_starts, train_sets)
    ]
    return _evaluate_quarters(
        create_literal_df(
            spark,
            train_counts,
            "quarter_start date, train_rows bigint, train_defaults bigint",
        ),
        materialize(
            union_tables(
                _score_quarter(test_df, start, model)
                for start, model in zip(quarter_starts, models)
            )
        ),
    )
