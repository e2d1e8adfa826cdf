"""Distribution statistics and drift metrics for every column of the feature store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.features.views import (
    categorical_feature_names,
    feature_names,
    unpivot_numeric_features,
    numeric_feature_names,
    pad_missing_features,
)
from lendmart.functions.columns import as_array, double_array_literal, quote, quote_all
from lendmart.functions.numbers import array_sum, finite_or_null, sum_or_zero
from lendmart.functions.parsing import as_text
from lendmart.monitoring.accounts import with_merge_group
from lendmart.operators.cumulative import with_running_counts
from lendmart.operators.salting import with_group_totals
from lendmart.periods import BASELINE_YEAR
from lendmart.sources.workspace import materialize

# The relative rank error is at most 1 / QUANTILE_ACCURACY for a sketch and 1 / SUMMARY_QUANTILES for a summary.
QUANTILE_ACCURACY = 5000
SUMMARY_QUANTILES = 1000

DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001


def _unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot features to long format: ``position``, ``feature_name``, and a finite ``number`` or a ``text``."""
    numeric_cols = numeric_feature_names(features)
    non_numeric_cols = [
        name for name in feature_names(features) if name not in numeric_cols
    ]
    text_values = F.array([as_text(quote(name)) for name in non_numeric_cols])
    arrays_df = features.select(
        as_array(numeric_cols).alias("numbers"), text_values.alias("texts")
    )
    return arrays_df.select(
        "*",
        F.posexplode(F.lit(numeric_cols + non_numeric_cols)).alias(
            "position", "feature_name"
        ),
    ).select(
        "position",
        "feature_name",
        finite_or_null(F.get("numbers", "position")).alias("number"),
        F.get("texts", F.col("position") - len(numeric_cols)).alias("text"),
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Compute missing, non-missing and exact distinct counts per feature, plus numeric min, max, mean and stddev."""
    long_df = pad_missing_features(_unpivot_features(features), feature_names(features))
    has_value = F.isnotnull("number") | F.isnotnull("text")
    return long_df.groupBy("feature_name").agg(
        (F.count("position") - F.count_if(has_value)).alias("missing_count"),
        F.count_if(has_value).alias("filled_count"),
        F.count_distinct(F.when(has_value, F.struct("number", "text"))).alias(
            "distinct_count"
        ),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean_value"),
        F.stddev_samp("number").alias("std_value"),
    )


def estimate_percentiles(
    features: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the finite values of every numeric feature.

    Per-task sketches are merged in groups, and each group is summarised by equally spaced quantiles. The final merge
    receives only these summaries, whose total size is fixed.
    """
    long_df = pad_missing_features(
        with_merge_group(unpivot_numeric_features(features)),
        numeric_feature_names(features),
    )
    probabilities = double_array_literal(
        (step + 0.5) / SUMMARY_QUANTILES for step in range(SUMMARY_QUANTILES)
    )
    summaries_df = long_df.groupBy("feature_name", "merge_group").agg(
        F.count("value").alias("weight"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("steps"),
    )
    feature_window = Window.partitionBy("feature_name")
    rank_exprs = {
        "reached": F.sum("weight").over(feature_window.orderBy("value")),
        "total": F.sum("weight").over(feature_window),
    }
    ranked_df = summaries_df.select(
        "feature_name", "weight", F.explode_outer("steps").alias("value")
    ).withColumns(rank_exprs)
    quantiles = (
        F.expr(f"min(value) FILTER (WHERE 100 * reached >= {percentile} * total)")
        for percentile in percentiles
    )
    quantiles_df = ranked_df.groupBy("feature_name").agg(
        F.expr(f"max(total) DIV {SUMMARY_QUANTILES}").alias("value_count"),
        F.array(*quantiles).alias("quantiles"),
    )
    exploded_df = quantiles_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percent_point")
    )
    quantile = F.get("quantiles", "position").alias("quantile_value")
    return exploded_df.select("feature_name", "percent_point", "value_count", quantile)


def _with_periods(features: DataFrame, baseline_year: int) -> DataFrame:
    """Keep rows from the baseline year onwards, adding ``is_baseline`` and, for later years, ``quarter_start``."""
    year = F.year("loan_start_date")
    period_exprs = {
        "is_baseline": year == baseline_year,
        "quarter_start": F.when(
            year > baseline_year, F.trunc("loan_start_date", "quarter")
        ),
    }
    return features.filter(year >= baseline_year).withColumns(period_exprs)


def _bin_by_baseline_deciles(features: DataFrame, baseline_year: int) -> DataFrame:
    """Return the row count ``n`` and the ``bin`` per feature, value and ``quarter_start`` (null for the baseline).

    The bins are the exact baseline deciles, plus one for missing values. A value's bin is derived from the number of
    baseline values strictly below it, so all periods are binned in one ordered pass without computing bin edges.
    """
    period_cols = ["is_baseline", "quarter_start"]
    long_df = unpivot_numeric_features(
        _with_periods(features, baseline_year), period_cols
    )
    counts_df = long_df.groupBy("feature_name", "value", *period_cols).agg(
        F.count("*").alias("n"),
        F.when(F.col("is_baseline"), F.count("value")).otherwise(0).alias("baseline"),
    )
    # Baseline rows sort last among ties, so the running count includes only strictly smaller values.
    ranked_df = with_running_counts(
        counts_df, "feature_name", ["value", *period_cols], ["baseline"]
    )
    edges_below = F.zeroifnull(
        F.floor(F.try_divide(F.col("baseline_before") * DRIFT_BINS, "baseline_total"))
    )
    bin_index = F.when(F.isnull("value"), DRIFT_BINS).otherwise(
        F.least(edges_below, F.lit(DRIFT_BINS - 1))
    )
    return ranked_df.withColumn("bin", bin_index)


def measure_drift(features: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Compute the population stability index (PSI) of every numeric feature per quarter after the baseline year."""
    bin_index, n = F.col("bin"), F.col("n")
    bin_counts = F.array(
        [F.sum(F.when(bin_index == index, n)) for index in range(DRIFT_BINS + 1)]
    )
    shares = F.transform(
        "bin_rows",
        lambda count: F.greatest(count / F.col("row_count"), F.lit(MIN_BIN_SHARE)),
    )
    baseline_shares = F.max(F.when(F.isnull("quarter_start"), F.col("shares"))).over(
        Window.partitionBy("feature_name")
    )
    psi = array_sum(
        F.zip_with(
            "shares",
            "baseline_shares",
            lambda actual, expected: (actual - expected) * F.ln(actual / expected),
        )
    )
    return (
        _bin_by_baseline_deciles(features, baseline_year)
        .groupBy("feature_name", "quarter_start")
        .agg(F.sum(n).alias("row_count"), bin_counts.alias("bin_rows"))
        .withColumn("shares", shares)
        .withColumn("baseline_shares", baseline_shares)
        .dropna(subset=["quarter_start", "baseline_shares"])
        .select("feature_name", "quarter_start", "row_count", psi.alias("psi"))
    )


def measure_category_drift(
    features: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Measure the drift of every categorical feature per quarter after the baseline year.

    ``shifted_share`` is the total variation distance: the fraction of rows that would have to change category to match
    the baseline. ``unseen_share`` is the fraction whose category is absent from the baseline. Null counts as a
    category. Dirty text can have unbounded cardinality, so a feature's categories are never collected in one task.
    """
    categorical_cols = quote_all(categorical_feature_names(features))
    long_df = _with_periods(features, baseline_year).unpivot(
        "quarter_start", categorical_cols, "feature_name", "value"
    )
    counts_df = long_df.groupBy(
        F.struct("feature_name", "quarter_start").alias("line"), "value"
    ).count()
    totals_df = with_group_totals(
        materialize(counts_df), "line", "value", {"row_count": (F.sum, "count")}
    )
    share = F.col("share")
    baseline_share = F.col("baseline_share")
    baseline_share_expr = F.max(F.when(F.isnull("quarter_start"), share)).over(
        Window.partitionBy("feature_name", "value")
    )
    return (
        totals_df.select(
            "line.*",
            "value",
            "row_count",
            (F.col("count") / F.col("row_count")).alias("share"),
        )
        .withColumn("baseline_share", baseline_share_expr)
        .filter("quarter_start IS NOT NULL")
        .groupBy("feature_name", "quarter_start", "row_count")
        .agg(
            F.sum(F.greatest(share - F.zeroifnull(baseline_share), F.lit(0))).alias(
                "shifted_share"
            ),
            sum_or_zero(share, where=baseline_share.isNull()).alias("unseen_share"),
        )
    )
