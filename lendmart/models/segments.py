"""K-means customer segmentation on the latest web activity."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendmart.catalog import CLICKSTREAM
from lendmart.features.profiles import get_latest_per_customer
from lendmart.functions.columns import double_array_literal, quote_all
from lendmart.functions.numbers import array_sum, finite_or_null
from lendmart.models.training import coalesce_for_training
from lendmart.operators.cumulative import with_running_counts
from lendmart.operators.reshape import create_literal_df
from lendmart.periods import REPORTING_DATE
from lendmart.sources.workspace import Scratch, write_temp_table

Centroids = list[list[float]]

# Clustering has converged once at most this fraction of customers is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.015


@dataclass(frozen=True)
class Segmentation:
    """Segment centroids (``means``) and each customer's segment and distance to its centroid (``members``)."""

    means: DataFrame
    members: DataFrame


def _centroids_to_literal(centroids: Centroids) -> Column:
    return F.array(*map(double_array_literal, centroids))


def _squared_distance(centre: Column) -> Column:
    return array_sum(F.zip_with("point", centre, lambda x, y: (x - y) * (x - y)))


def _assign_clusters(
    points_df: DataFrame, centroids: Centroids, output_col: str = "segment_no"
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_col`` and the squared distance to it as ``gap``."""
    distances_df = points_df.withColumn(
        "gaps", F.transform(_centroids_to_literal(centroids), _squared_distance)
    )
    min_distance = F.array_min("gaps")
    return distances_df.withColumns(
        {
            output_col: F.array_position("gaps", min_distance).cast("int") - 1,
            "gap": min_distance,
        }
    ).drop("gaps")


def _centroid_expr(num_features: int) -> Column:
    return F.array([F.avg(F.get("point", axis)) for axis in range(num_features)]).alias(
        "mean"
    )


def _between_group_sum_of_squares(groups: list[Row]) -> float:
    """Return the between-group sum of squares, which equals the total minus the within-group sum of squares."""
    sizes = np.array([group.size for group in groups])
    means = np.array([group.mean for group in groups])
    return sizes @ ((means - np.average(means, axis=0, weights=sizes)) ** 2).sum(axis=1)


def _find_best_quantile_bins(
    points_df: DataFrame, num_features: int, num_bins: int
) -> list[Row]:
    """Return each quantile bin's ``size`` and ``mean``, binning on the feature that minimizes within-bin variance."""
    values_df = points_df.select(
        "customer_id",
        F.posexplode("point").alias("axis", "value"),
        F.lit(1).alias("points"),
    )
    with Scratch(points_df.sparkSession) as scratch:
        ranked_df = with_running_counts(
            values_df, "axis", ["value", "customer_id"], ["points"], scratch.materialize
        )
        binned_df = ranked_df.selectExpr(
            "customer_id",
            "axis",
            f"points_before * {num_bins} DIV points_total AS band",
        )
        by_bin = binned_df.join(points_df, "customer_id").groupBy("axis", "band")
        bins = sorted(
            by_bin.agg(
                F.count("*").alias("size"), _centroid_expr(num_features)
            ).collect()
        )
    return max(
        ([row for row in bins if row.axis == axis] for axis in range(num_features)),
        key=_between_group_sum_of_squares,
    )


def _iterate_until_converged(
    points_df: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[DataFrame, Centroids]:
    """Run Lloyd's algorithm to convergence and return the assigned points and cluster means.

    MLlib may stop early or leave a cluster empty. Empty clusters are reseeded at the point farthest from its centroid.
    Each iteration lowers the sum of squared distances, so the loop terminates, usually after one iteration.
    """
    mean = _centroid_expr(len(centroids[0]))
    outlier = F.max(F.struct("gap", "point")).alias("outlier")
    while True:
        assigned_df = _assign_clusters(points_df, centroids)
        clusters = sorted(
            assigned_df.groupBy("segment_no").agg(mean, outlier).collect()
        )
        active_centroids = [centroids[row.segment_no] for row in clusters]
        means = [row.mean for row in clusters]
        farthest = max(row.outlier for row in clusters)
        if len(active_centroids) < num_clusters and farthest.gap > 0:
            active_centroids.append(farthest.point)
        if active_centroids != centroids:
            centroids = active_centroids
            continue
        needs_reassignment = F.col("segment_no") != F.col("nearest_mean")
        if (
            _assign_clusters(assigned_df, means, "nearest_mean")
            .agg(F.avg(needs_reassignment.cast("int")))
            .first()[0]
            <= CONVERGENCE_TOLERANCE
        ):
            return assigned_df, means
        centroids = means


def segment_customers(
    clickstream_df: DataFrame, num_clusters: int = 6, as_of: date = REPORTING_DATE
) -> Segmentation:
    """Cluster customers with k-means on the unscaled features of their latest activity snapshot.

    If quantile binning on one feature gives a lower within-cluster sum of squares, k-means restarts from the bin means.
    Lloyd's algorithm never increases that sum, so the result is at least as good as any such binning.
    """
    spark = clickstream_df.sparkSession
    feature_names = quote_all(CLICKSTREAM.measures_among(clickstream_df.columns))
    point = F.transform(
        F.array(feature_names), lambda value: F.zeroifnull(finite_or_null(value))
    )
    points_table = write_temp_table(
        get_latest_per_customer(clickstream_df, as_of).select(
            *CLICKSTREAM.key, point.alias("point")
        )
    )
    points_df = points_table.read()
    means_schema = ", ".join(
        ["segment_no int", *(f"{name} double" for name in feature_names)]
    )
    if points_table.row_count == 0:
        empty_members_df = points_df.select(
            *CLICKSTREAM.key, F.lit(0).alias("segment_no"), F.lit(0.0).alias("distance")
        )
        return Segmentation(
            create_literal_df(spark, [], means_schema), empty_members_df
        )

    vectors_df = coalesce_for_training(points_df, points_table.row_count).select(
        array_to_vector("point").alias("features")
    )
    model = KMeans(k=num_clusters, seed=0).fit(vectors_df)
    assigned_df, means = _iterate_until_converged(
        points_df,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_clusters,
    )
    clusters = (
        assigned_df.groupBy("segment_no")
        .agg(F.count("*").alias("size"), _centroid_expr(len(feature_names)))
        .collect()
    )
    bins = _find_best_quantile_bins(points_df, len(feature_names), num_clusters)
    if _between_group_sum_of_squares(bins) > _between_group_sum_of_squares(clusters):
        assigned_df, means = _iterate_until_converged(
            points_df, [row.mean for row in bins], num_clusters
        )
    distance = F.sqrt(
        _squared_distance(F.get(_centroids_to_literal(means), "segment_no"))
    )
    return Segmentation(
        create_literal_df(
            spark,
            [(segment_no, *mean) for segment_no, mean in enumerate(means)],
            means_schema,
        ),
        assigned_df.select(*CLICKSTREAM.key, "segment_no", distance.alias("distance")),
    )
