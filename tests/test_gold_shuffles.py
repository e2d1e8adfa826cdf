"""Tests that the gold build shuffles few wide rows without dropping required ones. All customer data is synthetic."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from lendmart.features import dataset
from lendmart.operators import asof
from lendmart.operators.reshape import create_literal_df
from lendmart.operators.salting import COPIES_PER_CHUNK
from tests.comparison import assert_same_rows


def day(offset):
    return None if offset is None else date(2023, 6, 1) + timedelta(offset)


@pytest.mark.parametrize(
    "point_type, snapshot_type", [("int", "int"), ("bigint", "int"), ("int", "bigint")]
)
def test_asof_candidates_returns_latest_snapshot_per_lookup_point(
    spark, point_type, snapshot_type
):
    rng = random.Random(0)
    key_date_pairs = [
        (key, day(n)) for key in (None, *range(30)) for n in (None, *range(20))
    ]
    points = rng.sample(key_date_pairs, 120)
    snapshots = rng.sample(key_date_pairs, 300)
    valid_snapshots = [row for row in snapshots if None not in row]
    matches_per_point = (
        [row for row in valid_snapshots if row[0] == point[0] and row <= point]
        for point in points
        if None not in point
    )
    candidates_df = asof.asof_candidates(
        create_literal_df(spark, points, f"key {point_type}, asked date"),
        create_literal_df(spark, snapshots, f"key {snapshot_type}, dated date"),
        key="key",
        point_date="asked",
        snapshot_date="dated",
    )
    assert candidates_df.dtypes == [("key", snapshot_type), ("dated", "date")]
    assert_same_rows(
        candidates_df, {max(matches) for matches in matches_per_point if matches}
    )


def test_feature_label_join_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = [
        ("broker", 0, 300_001),
        ("broker", 1, 2),
        ("edge", 1, COPIES_PER_CHUNK),
        ("single", 0, 1),
    ]
    schema = "customer_id string, default_flag int, loans int"
    start_date = F.lit(day(0)).alias("loan_start_date")
    counts_df = create_literal_df(
        spark, [*expected, ("no features", 0, 3), (None, 1, 3)], schema
    )
    labels_df = counts_df.select(
        "customer_id",
        start_date,
        "default_flag",
        F.explode(F.sequence(F.lit(1), "loans")),
    )
    customers = [["broker"], ["edge"], ["single"], ["no label"], [None]]
    joined_df = dataset.join_features_and_labels(
        create_literal_df(spark, customers, "customer_id string").select(
            "*", start_date
        ),
        labels_df,
    )
    assert joined_df.columns == ["customer_id", "loan_start_date", "default_flag"]
    assert_same_rows(joined_df.groupBy("customer_id", "default_flag").count(), expected)
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100_000
    )
