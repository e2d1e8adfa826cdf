"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.operators import components
from lendmart.operators.asof import (
    LookbackAggregate,
    asof_join,
    with_lookback_aggregates,
)
from lendmart.operators.changes import among, diff_tables
from lendmart.operators.cumulative import with_running_counts
from lendmart.operators.dedup import latest_per_key, latest_per_key_where
from lendmart.operators.moments import pairwise_correlations, weighted_mean_std
from lendmart.operators.reshape import create_literal_df
from lendmart.operators.runs import collapse_runs
from lendmart.operators.salting import look_up, repeat_rows, with_group_totals
from lendmart.operators.separation import compute_auc_ks
from lendmart.sources.workspace import Scratch
from tests.comparison import assert_same_rows, collect_rows

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(30)]
KEY_DATE_PAIRS = [
    (key, day) for key in ("a", "A", "a ", "", None) for day in (*DAYS, None)
]
LOOKUP_POINTS = [*KEY_DATE_PAIRS, ("stranger", DAYS[-1])]
SNAPSHOTS = [
    (*pair, n or None, n * 7 % 41)
    for n, pair in enumerate(random.Random(0).sample(KEY_DATE_PAIRS, 40))
]
SNAPSHOTS += [("stranger", None, 1, 99)]
LOOKUP_KWARGS = {"key": "key", "point_date": "asked", "snapshot_date": "day"}


@pytest.fixture(scope="module")
def points(spark):
    return create_literal_df(spark, LOOKUP_POINTS, "key string, asked date")


@pytest.fixture(scope="module")
def snapshots(spark):
    return create_literal_df(
        spark, SNAPSHOTS, "key string, day date, value int, merit int"
    )


def get_visible_snapshots(key, as_of_date, max_age=inf):
    """Return the key's snapshots dated 0 to `max_age` days before `as_of_date`, without the key column."""
    key_snapshots = [
        row[1:]
        for row in SNAPSHOTS
        if None not in (key, as_of_date, row[1]) and row[0] == key
    ]
    return [row for row in key_snapshots if 0 <= (as_of_date - row[0]).days <= max_age]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_age", [inf, 3, 0])
def test_asof_join_selects_latest_eligible_snapshot(points, snapshots, how, max_age):
    age_limits = None if max_age == inf else {"s": max_age}
    joined_df = asof_join(
        points, {"s": snapshots}, **LOOKUP_KWARGS, how=how, max_age_days=age_limits
    )
    expected = [
        (*point, *max(get_visible_snapshots(*point, max_age), default=[None] * 3))
        for point in LOOKUP_POINTS
    ]
    assert_same_rows(
        joined_df.select("key", "asked", "s.*"),
        [row for row in expected if how == "left" or row[2]],
    )


def test_asof_join_can_rank_by_other_columns(points, snapshots):
    joined_df = asof_join(points, {"s": snapshots}, **LOOKUP_KWARGS, rank_by=["merit"])
    expected = [
        (*point, *max(get_visible_snapshots(*point), key=lambda row: row[2]))
        for point in LOOKUP_POINTS
        if get_visible_snapshots(*point)
    ]
    assert_same_rows(joined_df.select("key", "asked", "s.*"), expected)


def test_inner_asof_join_requires_match_in_every_table(points, snapshots):
    joined_df = asof_join(
        points, {"s": snapshots, "t": snapshots.filter("key = 'a'")}, **LOOKUP_KWARGS
    )
    assert_same_rows(
        joined_df.select("key", "asked"),
        [("a", day) for day in DAYS if get_visible_snapshots("a", day)],
    )


def test_lookback_aggregates_respect_day_windows(points, snapshots):
    aggs = {
        "seen": LookbackAggregate(F.count("day")),
        "best": LookbackAggregate(F.max("merit"), days=5),
    }
    result_df = with_lookback_aggregates(
        points, snapshots, aggs, key="key", point_date="asked", event_date="day"
    )
    expected = [
        (
            *point,
            len(get_visible_snapshots(*point)),
            max((row[2] for row in get_visible_snapshots(*point, 4)), default=None),
        )
        for point in LOOKUP_POINTS
    ]
    assert_same_rows(result_df, expected)


def test_lookups_reject_unsupported_join_type_and_ambiguous_columns(points, snapshots):
    with pytest.raises(ValueError, match="how"):
        asof_join(points, {"s": snapshots}, **LOOKUP_KWARGS, how="full")
    with pytest.raises(ValueError, match="merit"):
        with_lookback_aggregates(
            snapshots, snapshots, {}, key="key", point_date="day", event_date="day"
        )


def test_latest_per_key_where_matches_filtering_after_deduplication(snapshots):
    predicate = F.col("value") % 2 == 0
    expected_df = latest_per_key(snapshots, ["day"], ["merit"]).filter(predicate)
    assert (
        0
        < expected_df.count()
        < latest_per_key(snapshots.filter(predicate), ["day"], ["merit"]).count()
    )
    assert_same_rows(
        latest_per_key_where(snapshots, ["day"], ["merit"], predicate), expected_df
    )


def test_collapse_runs_splits_on_null_safe_value_change(spark):
    rows = [("a", day, value) for day, value in zip(DAYS, [None, None, 1, None])] + [
        ("a", None, 5),
        (None, DAYS[0], 5),
    ]
    runs_df = collapse_runs(
        create_literal_df(spark, rows, "key string, day date, value int"),
        "key",
        "day",
        ["value"],
    )
    expected = [
        ("a", 1, None, DAYS[0], DAYS[1], DAYS[2], 2),
        ("a", 2, 1, DAYS[2], DAYS[2], DAYS[3], 1),
        ("a", 3, None, DAYS[3], DAYS[3], None, 1),
    ]
    assert_same_rows(runs_df, expected)


def test_diff_and_semi_join_match_null_keys(spark):
    old_df = create_literal_df(
        spark, [(None, 1.0), ("same", nan), ("gone", None)], "key string, value double"
    )
    new_df = create_literal_df(
        spark, [(None, 2.0), ("same", nan), ("", None)], "key string, value double"
    )
    expected = [
        (None, {"value": 1.0}, {"value": 2.0}),
        ("gone", {"value": None}, None),
        ("", None, {"value": None}),
    ]
    assert_same_rows(diff_tables(old_df, new_df, ["key"]), expected)
    assert_same_rows(among(old_df, new_df.select("key")), [(None, 1.0), ("same", nan)])


def test_running_counts_accumulate_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(3000).selectExpr(
        "if(id < 5, 'small', 'large') AS name", "hash(id) AS value", "id % 7 AS n"
    )
    window_prefix = "sum(n) OVER (PARTITION BY name"
    expected_df = df.selectExpr(
        "*", f"{window_prefix} ORDER BY value) - n", f"{window_prefix})"
    )
    assert_same_rows(with_running_counts(df, "name", ["value"], ["n"]), expected_df)


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    totals_df = with_group_totals(
        df, "key", "id", {"n": (F.sum, F.lit(1)), "lowest": (F.min, "id")}
    )
    expected_df = df.selectExpr(
        "id", "count(*) OVER (PARTITION BY key)", "min(id) OVER (PARTITION BY key)"
    )
    assert_same_rows(totals_df.select("id", "n", "lowest"), expected_df)


def test_repeat_rows_distributes_copies_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = [("crowd", 1_000_001), ("whole piece", 10_000), (None, 1)]
    df = create_literal_df(
        spark, [*expected, ("none", 0), ("unknown", None)], "key string, copies bigint"
    )
    repeated_df = repeat_rows(df, "copies", ["key"])
    assert_same_rows(repeated_df.groupBy(repeated_df.columns).count(), expected)
    assert (
        max(
            size
            for _, size in repeated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 250_000
    )


def test_auc_and_ks_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        ("mixed", float(rng.randrange(12)), rng.randrange(2), rng.randint(1, 3))
        for _ in range(80)
    ]
    bad, good = (
        [s for _, s, label, weight in rows if label == target for _ in range(weight)]
        for target in (1, 0)
    )
    auc = np.mean([(b > g) + (b == g) / 2 for b in bad for g in good])
    ks = max(
        abs(np.mean(np.array(bad) <= cutoff) - np.mean(np.array(good) <= cutoff))
        for cutoff in range(12)
    )

    rows += [("mixed", None, 1, 9), ("pure", 1.0, 1, 2)]
    df = create_literal_df(
        spark, rows, "name string, score double, label int, copies bigint"
    )
    expected = [("mixed", len(bad), len(good), auc, ks), ("pure", 2, 0, None, None)]
    assert_same_rows(compute_auc_ks(df, "name", "score", "label", "copies"), expected)


def test_weighted_mean_std_is_numerically_stable_for_large_values(spark):
    rows = [("far", 1e9 + step, step + 1) for step in range(4)] + [
        ("flat", 0.1, 3),
        ("flat", 0.1, 7),
        ("no", None, 1),
    ]
    stats_df = weighted_mean_std(
        create_literal_df(spark, rows, "name string, x double, n bigint"),
        "name",
        "x",
        "n",
    )
    assert sorted(collect_rows(stats_df)) == [
        ("far", 1e9 + 2, pytest.approx(1.0)),
        ("flat", 0.1, 0.0),
    ]


def test_correlations_use_finite_pairs_across_batches_and_partitions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    weights = rng.integers(1, 4, 200)
    columns = {
        "a": a,
        "far": 1e6 + a + rng.normal(size=200),
        "flat": np.full(200, 0.1),
        "gappy": np.where(a > 0, a * a, rng.choice([nan, inf], 200)),
        "void": np.full(200, nan),
    }
    expected = []
    for left, right in combinations(columns, 2):
        pair = np.repeat([columns[left], columns[right]], weights, axis=1)
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        undefined = {left, right} & {"flat", "void"}
        expected.append(
            (left, right, pair.shape[1], None if undefined else np.corrcoef(pair)[0, 1])
        )

    df = spark.createDataFrame(
        np.column_stack([*columns.values(), weights]).tolist(), [*columns, "copies"]
    )
    assert_same_rows(
        pairwise_correlations(df.repartition(3), list(columns), "copies"), expected
    )


def test_connected_components_merges_chains_and_hubs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 120)
    chain = spark.range(599).selectExpr("id AS a", "id + 1 AS b")
    hub = spark.range(1001, 1500).selectExpr("id AS a", "1000L AS b")
    small = create_literal_df(
        spark, [(-1, -2), (-2, -1), (-5, -5)], "a bigint, b bigint"
    )

    members = defaultdict(set)
    with Scratch(spark) as scratch:
        for node, component in collect_rows(
            components.connected_components(chain.union(hub).union(small), scratch)
        ):
            members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-5},
        {-1, -2},
        set(range(1000, 1500)),
        set(range(600)),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_salted_lookup_distributes_skewed_key_without_aqe(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    edges_df = spark.range(8000).selectExpr(
        "if(id < 7998, 0, nullif(id, 7999)) AS a", "id AS b"
    )
    joined_df = look_up(
        edges_df, spark.range(5).selectExpr("id AS a", "id + 10 AS target"), "a", "b"
    )
    assert_same_rows(
        joined_df.groupBy("a", "target").count(),
        [(0, 10, 7998), (7998, None, 1), (None, None, 1)],
    )
    assert (
        max(
            n
            for _, n in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).agg(F.count("target"))
            )
        )
        < 1300
    )
