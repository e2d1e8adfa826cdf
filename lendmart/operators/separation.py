"""Discrimination metrics (AUC and KS) for binary classification scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.numbers import sum_or_zero
from lendmart.operators.cumulative import with_running_counts


def _cumulative_share(count_col: str) -> Column:
    return F.try_divide(
        F.col(f"{count_col}_before") + F.col(count_col), f"{count_col}_total"
    )


def compute_auc_ks(
    df: DataFrame, group_col: str, score_col: str, label_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``auc`` and ``ks`` and the weighted ``positives`` and ``negatives`` counts per group.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    It uses running counts over the distinct scores to avoid a pairwise join. ``ks`` is the maximum distance between the
    two cumulative distributions. Both are null unless both classes are present. Rows with a null score are excluded.
    """
    scored = df.filter(F.isnotnull(score_col))
    by_score = scored.groupBy(group_col, score_col).agg(
        sum_or_zero(weight_col, where=F.col(label_col) == 1).alias("positives"),
        sum_or_zero(weight_col, where=F.col(label_col) == 0).alias("negatives"),
    )
    ranked = with_running_counts(
        by_score, group_col, [score_col], ["positives", "negatives"]
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    )
    return ranked.groupBy(group_col).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc"
        ),
        F.max(
            F.abs(_cumulative_share("positives") - _cumulative_share("negatives"))
        ).alias("ks"),
    )
