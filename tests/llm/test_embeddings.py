"""Tests for embedding near-duplicate detection against brute-force cosine similarity."""

import math

import numpy as np
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from lendmart.llm.embeddings import EmbeddingDeduplicator
from lendmart.llm.quantizer import Quantizer
from lendmart.llm.queries import read_table, similar_embeddings
from lendmart.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import reference_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clusters(count, size, noise, width=64):
    rng = np.random.default_rng(count)
    return np.repeat(
        rng.normal(size=(count, width)), size, axis=0
    ) + noise * rng.normal(size=(count * size, width))


def brute_force_cosine_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n, components[i], components[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_quantized_lower_bounds_hold_and_prune_most_pairs():
    points = generate_clusters(3000, 1, 0).astype(np.float32) / 8
    quantizer = Quantizer.fit(points[:2000], lists=4)
    list_ids, codes, errors = quantizer.encode(points)
    lower_bounds = (
        quantizer.distances(points[-50:], 0, codes[list_ids == 0])
        - errors[list_ids == 0]
    )
    assert (
        lower_bounds
        <= np.linalg.norm(points[-50:, None] - points[list_ids == 0], axis=2) + 1e-4
    ).all()
    assert (lower_bounds > 0.2).mean() > 0.99


def test_exhaustive_probing_is_exact_when_cluster_spans_many_tiles(spark):
    vectors = np.vstack(
        [
            generate_clusters(1, 150, 0.14),
            generate_clusters(40, 5, 0.14),
            generate_clusters(3, 20, 0),
        ]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors + vectors[:30])
    ]
    result_df = EmbeddingDeduplicator(
        probe_deviations=math.inf, tile_size=32
    ).components(create_literal_df(spark, rows, SCHEMA))
    assert_same_rows(result_df, brute_force_cosine_groups(rows))


def test_default_probing_has_high_recall_and_no_false_positives_near_threshold(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(generate_clusters(1000, 4, 0.135).tolist())
    ]
    actual = sorted(
        collect_rows(
            EmbeddingDeduplicator(sample_size=1500).components(
                create_literal_df(spark, rows, SCHEMA)
            )
        )
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_cosine_groups(rows))
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.995 * expected_degrees.sum() > 4000


def test_finds_all_edges_in_large_low_rank_cluster(spark):
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(256, 4)))[0].T
    vectors = basis[0] + 0.2 * rng.normal(size=(800, 3)) @ basis[1:]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = EmbeddingDeduplicator().components(
        create_literal_df(spark, rows, SCHEMA)
    )
    expected = brute_force_cosine_groups(rows)
    assert result_df.agg(F.sum("n_links")).first()[0] == sum(row[1] for row in expected)
    assert_same_rows(result_df, expected)


def test_training_sample_is_capped_for_high_dimensional_vectors(spark, monkeypatch):
    sample_sizes, original_fit = [], Quantizer.fit
    monkeypatch.setattr(
        Quantizer,
        "fit",
        lambda sample, lists: sample_sizes.append(sample.size)
        or original_fit(sample, lists),
    )
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            generate_clusters(1100, 2, 0.14, width=1024).tolist()
        )
    ]
    assert_same_rows(
        EmbeddingDeduplicator().components(create_literal_df(spark, rows, SCHEMA)),
        brute_force_cosine_groups(rows),
    )
    assert sample_sizes == [2**21]


def test_vectors_are_not_shuffled_once_per_probed_list(spark, monkeypatch):
    shuffled_counts = []
    original_apply = GroupedData.applyInArrow

    def count_and_apply(grouped, *args):
        shuffled_counts.extend(group["count"] for group in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", count_and_apply)
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(generate_clusters(1000, 2, 0.14).tolist())
    ]
    assert_same_rows(
        EmbeddingDeduplicator().components(create_literal_df(spark, rows, SCHEMA)),
        brute_force_cosine_groups(rows),
    )
    assert sum(shuffled_counts) == 2 * len(rows)


def test_probes_neighbour_lists_when_centroids_nearly_coincide():
    rng = np.random.default_rng(0)
    centroids = (1 / 8 + 1e-5 * rng.normal(size=(20, 64))).astype(np.float32)
    points = (1 / 8 + 0.015 * rng.normal(size=(200, 64))).astype(np.float32)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances < 0.2).all()
    assert (
        Quantizer(centroids, []).probes(points, distances.argmin(axis=1), 0.2).mean()
        == 1
    )


def test_handles_edge_case_vectors_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    singletons += [(22, [1.0, 0.0, 0.0], 1), (23, [1.0, 0.0], 2)]
    connected = [(30, [1.0, 0.0], 1), (31, [1e300, 1e298], 1), (32, [1e-300, 0.0], 1)]
    higher_dim = [(40, [0.0] * 8 + [1.0], 1), (41, [0.0] * 8 + [2.0], 1)]
    vectors_df = create_literal_df(
        spark,
        [*singletons, *connected, *higher_dim, connected[0], (None, [1.0, 0.0], 1)],
        SCHEMA,
    )
    result_df = EmbeddingDeduplicator().components(
        vectors_df.withColumns({"copies": F.lit("x"), "vector": F.lit("x")})
    )
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 2, 30, n == 30) for n, _, _ in connected
    ]
    assert_same_rows(result_df, [*expected, (40, 1, 40, True), (41, 1, 40, False)])


def test_empty_input_returns_no_components(spark):
    assert (
        EmbeddingDeduplicator().components(spark.createDataFrame([], SCHEMA)).collect()
        == []
    )


def test_similar_embeddings_query_matches_brute_force(spark, small_data):
    expected = brute_force_cosine_groups(
        collect_rows(read_table(spark, small_data, "embeddings"))
    )
    assert_same_rows(similar_embeddings(spark, small_data), expected)
