"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from lendmart.llm import jaccard_filters, joins
from lendmart.llm.jaccard import JaccardJoin
from lendmart.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from lendmart.sources.workspace import Scratch
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_shingles,
    reference_connected_components,
)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice([f"edit{seed}x{i}", "common", ""])
    return " ".join(words)


def corpus():
    """Return texts with near-threshold clusters, chained sliding windows, a shared passage, exact ties and edge cases."""
    words = [f"w{i}" for i in range(400)]
    passage = generate_text(7, 90)
    long_text = generate_text(8, 30_000)
    return [
        *(
            apply_random_edits(generate_text(cluster, 100), seed, seed % 4)
            for cluster in range(3)
            for seed in range(40)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 6)),
        *(f"{generate_text(100 + seed, seed)} {passage}" for seed in range(30)),
        *(" ".join(words[350 : 350 + length]) for length in (23, 20, 17)),
        *(long_text, apply_random_edits(long_text, 0, 300), long_text.upper()),
        *EDGE_CASE_TEXTS * 2,
    ]


def brute_force_similar_pairs(texts, width, percent):
    shingle_sets = [get_shingles(text, width) for text in texts]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return shingle_sets, [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "fragment_bits"), [(4, 85, 3), (5, 60, 1)]
)
def test_components_match_brute_force(spark, width, percent, fragment_bits):
    texts = corpus()
    shingle_sets, edges = brute_force_similar_pairs(texts, width, percent)
    components = reference_connected_components(
        range(len(texts)), (edge[:2] for edge in edges)
    )
    result_df = JaccardJoin(width, percent / 100, fragment_bits).components(
        documents(spark, enumerate(texts))
    )
    assert_same_rows(
        result_df.drop("class_id"),
        [
            (doc_id, len(shingles), components[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )


def test_finds_all_edges_between_distinct_shingle_sets(spark):
    texts = corpus()
    shingle_sets, expected = brute_force_similar_pairs(texts, 4, 85)
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    edges_df, members_df = JaccardJoin(4, 0.85).links(
        documents(spark, enumerate(texts))
    )
    assert_same_rows(members_df.drop("n_shingles"), enumerate(class_ids))
    class_edges = [
        (a, b, n) for a, b, n in expected if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert_same_rows(edges_df.drop("similarity"), class_edges)
    assert edges_df.agg(F.min("similarity")).first()[0] == 0.85


def test_shingles_are_counted_as_typed_rows_even_with_hot_key(spark, monkeypatch):
    schemas = []
    original_map = jaccard_filters.map_batches
    monkeypatch.setattr(
        jaccard_filters,
        "map_batches",
        lambda *args: schemas.append(args[2]) or original_map(*args),
    )
    docs_df = documents(
        spark, [(doc_id, f"common own{doc_id}") for doc_id in range(2500)]
    )
    with Scratch(spark) as scratch:
        postings_df = (
            JaccardJoin(1, 0.5)
            ._index(docs_df, scratch)
            .postings.select("doc_id", "cells", "size", "rest", "lone")
        )
        assert_same_rows(postings_df, [(doc_id, 3, 2, 1, 1) for doc_id in range(2500)])
    assert schemas and not any("binary" in schema for schema in schemas)


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_similar = JaccardJoin._similar
    monkeypatch.setattr(
        JaccardJoin,
        "_similar",
        lambda *args: pair_counts.append(args[1].count()) or original_similar(*args),
    )
    base_text = generate_text(0, 150)
    cluster_df = documents(
        spark, [(seed, apply_random_edits(base_text, seed, 1)) for seed in range(1200)]
    )
    assert collect_rows(
        JaccardJoin().components(cluster_df).groupBy("component_id").count()
    ) == [(0, 1200)]
    assert sum(pair_counts) < 3 * 1200


def test_near_threshold_cluster_is_exact_with_few_verified_pairs(spark, monkeypatch):
    pair_counts = []
    original_similar = JaccardJoin._similar
    monkeypatch.setattr(
        JaccardJoin,
        "_similar",
        lambda *args: pair_counts.append(args[1].count()) or original_similar(*args),
    )
    texts = [
        apply_random_edits(generate_text(0, 150), seed, 1 + seed % 4)
        for seed in range(700)
    ]
    expected = reference_connected_components(
        range(700), (edge[:2] for edge in brute_force_similar_pairs(texts, 4, 85)[1])
    )
    result_df = JaccardJoin(4, 0.85).components(documents(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "component_id"), expected.items())
    assert sum(pair_counts) < 10 * 700


def test_deduplicate_preserves_retained_rows_with_arbitrary_ids_and_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    text = generate_text(0, 200)
    retained_rows = [
        (1, text),
        (1, text),
        (1, generate_text(1, 150)),
        (None, text),
        (3, None),
        (4, None),
        (5, generate_text(1, 150)),
    ]
    docs_df = documents(
        spark, [*retained_rows, (2, apply_random_edits(text, 0, 1))]
    ).toDF("my.id", "body")
    docs_df = docs_df.withColumns(
        {name: F.lit(9) for name in ("doc_id", "text", "component_id")}
    )
    result_df = JaccardJoin(id_column="my.id", text_column="body").deduplicate(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, [(*row, 9, 9, 9) for row in retained_rows])


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_similar_documents_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{small_data}/documents.parquet'"
    )
    assert_matches_sql(
        similar_documents(spark, small_data), SIMILAR_DOCUMENTS_SQL, connection
    )
