"""Model job entry points. Jobs read ``data_dir`` and write any output to ``target`` (default: a new shared temp path)."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.catalog import CLICKSTREAM
from lendmart.features.dataset import to_weighted_rows
from lendmart.features.stored import (
    load_application_rows,
    feature_rows,
    load_weighted_dataset,
)
from lendmart.inputs import Inputs
from lendmart.models.backtest import backtest_by_quarter
from lendmart.models.evaluation import (
    compute_calibration_curve,
    compare_age_bands,
    compare_cutoffs,
)
from lendmart.models.forest import rank_features
from lendmart.models.logistic import REASONS_SCHEMA, WEIGHTS_SCHEMA, LogisticModel
from lendmart.models.scoring import SCORES_SCHEMA, Scorer
from lendmart.models.segments import segment_customers
from lendmart.models.training import TrainingSet
from lendmart.operators.reshape import create_literal_df
from lendmart.periods import BACKTEST_YEAR, REPORTING_DATE, TRAINING_END
from lendmart.privacy import write_gold_table
from lendmart.sources.tables import write_table
from lendmart.sources.workspace import Scratch, new_temp_path, materialize


def _split_train_test_by_date(
    spark: SparkSession,
    data_dir: str,
    training_end: date,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[TrainingSet, DataFrame]:
    """Load labelled applications once and split them into train (before ``training_end``) and test (on or after)."""
    applications_df = materialize_fn(load_application_rows(Inputs(spark, data_dir)))
    is_train = F.col("loan_start_date") < training_end
    train_set = TrainingSet.of_stored(
        to_weighted_rows(applications_df.filter(is_train))
    )
    return train_set, applications_df.filter(~is_train)


def default_logistic_fit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Fit the logistic default risk model and write its weights, feature means and standard deviations."""
    with Scratch(spark) as scratch:
        train_set, _ = _split_train_test_by_date(
            spark, data_dir, training_end, scratch.materialize
        )
        model = LogisticModel.fit(train_set)
    weights_df = (
        model.as_table(spark) if model else create_literal_df(spark, [], WEIGHTS_SCHEMA)
    )
    return write_table(
        weights_df, target or new_temp_path(spark, "logistic-model")
    ).read()


def default_score_reasons(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the top three features by risk contribution for each out-of-time application."""
    train_set, test_df = _split_train_test_by_date(spark, data_dir, training_end)
    model = LogisticModel.fit(train_set)
    return (
        model.reasons(test_df)
        if model
        else create_literal_df(spark, [], REASONS_SCHEMA)
    )


def _score_out_of_time(
    spark: SparkSession, data_dir: str, training_end: date
) -> DataFrame:
    """Return the weighted test set with the predicted ``probability``, or no rows if a model cannot be fitted."""
    train_set, test_df = _split_train_test_by_date(spark, data_dir, training_end)
    model = LogisticModel.fit(train_set)
    weighted_df = to_weighted_rows(test_df)
    if model is None:
        return weighted_df.limit(0).withColumn("probability", F.lit(0.0))
    return weighted_df.withColumn("probability", model.probability())


def default_model_calibration(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Compute the logistic model's calibration curve on the out-of-time test set."""
    return compute_calibration_curve(_score_out_of_time(spark, data_dir, training_end))


def approval_cutoffs(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Report approvals and defaults avoided at each risk cutoff on the out-of-time test set."""
    return compare_cutoffs(_score_out_of_time(spark, data_dir, training_end))


def approval_fairness(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Report fairness metrics by age band and risk cutoff on the out-of-time test set."""
    return compare_age_bands(_score_out_of_time(spark, data_dir, training_end))


def default_model_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: date = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Write default probabilities for out-of-time applications. Train and save a model unless given ``model_path``."""
    output_dir = target or new_temp_path(spark, "default-scores")
    with Scratch(spark) as scratch:
        if model_path:
            is_out_of_time = F.col("loan_start_date") >= training_end
            features_df = scratch.materialize(
                feature_rows(Inputs(spark, data_dir)).filter(is_out_of_time)
            )
        else:
            train_set, features_df = _split_train_test_by_date(
                spark, data_dir, training_end, scratch.materialize
            )
            if scorer := Scorer.fit(train_set, scratch):
                model_path = f"{output_dir}/model"
                scorer.save(spark, model_path)
        scores_df = (
            Scorer.load(spark, model_path).score(features_df, scratch)
            if model_path
            else create_literal_df(spark, [], SCORES_SCHEMA)
        )
        return write_gold_table(scores_df, f"{output_dir}/scores").read()


def default_model_backtest(
    spark: SparkSession, data_dir: str, year: int = BACKTEST_YEAR
) -> DataFrame:
    """Backtest each quarter of a year: train on data available at its start and evaluate against final labels."""
    return backtest_by_quarter(Inputs(spark, data_dir).all_raw(), year)


def default_tree_importances(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Tune a random forest to predict default and rank its features by importance."""
    with Scratch(spark) as scratch:
        dataset = TrainingSet.of_stored(
            scratch.materialize(load_weighted_dataset(Inputs(spark, data_dir)))
        )
        return rank_features(dataset, split_date=training_end)


def clickstream_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Cluster customers into six segments by web activity, write the centroids and return the assignments."""
    segmentation = segment_customers(
        Inputs(spark, data_dir).records(CLICKSTREAM), as_of=as_of
    )
    write_table(segmentation.means, target or new_temp_path(spark, "segment-means"))
    return segmentation.members
