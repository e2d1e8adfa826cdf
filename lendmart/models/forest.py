"""Feature importances from a tuned random forest, which captures nonlinear effects and interactions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.features.views import WEIGHT_COLUMN, LABEL
from lendmart.models.categories import CategoryRates
from lendmart.models.training import TrainingSet
from lendmart.operators.reshape import create_literal_df
from lendmart.parallel import map_concurrently
from lendmart.periods import TRAINING_END
from lendmart.sources.workspace import Scratch

IMPORTANCES_SCHEMA = "place int, feature_name string, importance double, max_depth int, validation_auc double"

CANDIDATE_DEPTHS = (3, 5, 7)
NUM_TREES = 30
MIN_ROWS_PER_LEAF = 10


@dataclass(frozen=True)
class _Trial:
    depth: int
    importances: Sequence[float]
    auc: float | None


def _evaluate_depth(
    depth: int, train_df: DataFrame, validation_df: DataFrame | None = None
) -> _Trial:
    estimator = RandomForestClassifier(
        labelCol=LABEL,
        weightCol=WEIGHT_COLUMN,
        numTrees=NUM_TREES,
        maxDepth=depth,
        minInstancesPerNode=MIN_ROWS_PER_LEAF,
        seed=0,
    )
    # Copying drops the training summary, which would cause the SparkSession to be serialized into every task.
    forest = estimator.fit(train_df).copy()
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, weightCol=WEIGHT_COLUMN)
    auc = (
        None
        if validation_df is None
        else evaluator.evaluate(forest.transform(validation_df))
    )
    return _Trial(depth, forest.featureImportances.toArray().tolist(), auc)


def rank_features(
    dataset: TrainingSet,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    split_date: date = TRAINING_END,
) -> DataFrame:
    """Rank features by impurity-based importance. The result is empty unless both classes are present.

    Depth is tuned by out-of-time validation to mirror production use: forests train on applications before
    ``split_date``, and the one with the highest AUC on the rest is selected. If either split lacks a class, validation
    is skipped: one forest of the first depth is trained on all rows and ``validation_auc`` is null.
    """
    spark = dataset.rows.sparkSession
    if not dataset.has_both_labels:
        return create_literal_df(spark, [], IMPORTANCES_SCHEMA)
    is_train = F.col("loan_start_date") < split_date
    split_dfs = [dataset.rows.filter(is_train), dataset.rows.filter(~is_train)]
    splits = map_concurrently(spark, TrainingSet.of_stored, split_dfs)
    if not all(split.has_both_labels for split in splits):
        splits, depths = [dataset], depths[:1]

    with Scratch(spark) as scratch:
        category_rates = CategoryRates.fit(splits[0], scratch)
        encoded_splits = map_concurrently(
            spark, lambda split: category_rates.encode_set(split, scratch), splits
        )
        scales = encoded_splits[0].fit_scales()
        vector_dfs = map_concurrently(
            spark,
            scratch.materialize,
            [split.vectors(scales) for split in encoded_splits],
        )
        trials = map_concurrently(
            spark, lambda depth: _evaluate_depth(depth, *vector_dfs), depths
        )
    best_trial = max(trials, key=lambda trial: trial.auc)

    importances = zip((scale.feature_name for scale in scales), best_trial.importances)
    ranked = sorted(importances, key=lambda feature: (-feature[1], feature[0]))
    rows = [
        (rank, *feature, best_trial.depth, best_trial.auc)
        for rank, feature in enumerate(ranked, 1)
    ]
    return create_literal_df(spark, rows, IMPORTANCES_SCHEMA)
