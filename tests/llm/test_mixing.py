"""Tests for source mixing against targets computed by hand and by bisection."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendmart.llm import mixing
from lendmart.llm.mixing import SourceMix, assign_cyclic_weights
from lendmart.llm.queries import read_table, source_mix
from lendmart.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, split_words

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    docs_df = create_literal_df(
        spark,
        [(1, source, "") for source in ("b", None, "é", "B", "b", "")],
        DOCS_SCHEMA,
    )
    assert_same_rows(
        assign_cyclic_weights(docs_df, [5, 2, 1]),
        [("", 5.0), ("B", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)],
    )


def test_redistributes_budget_above_caps_and_samples_identically_without_broadcast(
    spark, monkeypatch
):
    # Of the 3,000-word budget, a is capped first, at 200. Then b would get 1,400 and is capped at 1,000; c and null split 1,800.
    sources = ["a"] * 10 + ["b"] * 50 + ["c"] * 70 + [None] * 160 + ["unweighted"] * 10
    docs_df = create_literal_df(
        spark,
        [(n, source, "word " * 10) for n, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    weights = [
        ("a", 9.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        (None, 1.0),
        ("absent", 7.0),
    ]
    mix = SourceMix(create_literal_df(spark, weights, WEIGHTS), budget=1, max_epochs=2)
    assigned_df = mix.assign(docs_df)
    source_stats_df = assigned_df.groupBy("source", "target").agg(
        F.sum("repeats"), F.min("repeats"), F.max("repeats")
    )
    expected = [
        ("a", 200.0, 20, 2, 2),
        ("b", 1000.0, 100, 2, 2),
        ("c", 900.0, 90, 1, 2),
        (None, 900.0, 90, 0, 1),
    ]
    assert_same_rows(source_stats_df, [*expected, ("unweighted", 0.0, 0, 0, 0)])

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    sample_counts = Counter(
        doc_id for doc_id, _, _ in collect_rows(mix.sample(docs_df.repartition(5)))
    )
    assert sample_counts == Counter(
        dict(collect_rows(assigned_df.select("doc_id", "repeats")))
    )


def test_preserves_columns_of_edge_case_long_and_duplicate_rows_when_budget_exceeds_caps(
    spark,
):
    rows = [
        (n, "a", text)
        for n, text in [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)]),
            (4, "x"),
            (None, "x"),
        ]
    ]
    docs_df = create_literal_df(spark, [*rows, (50, "blank", None)], DOCS_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: F.lit(7) for name in ("size", "row", "key", "repeats", "a.b")}
    )
    sampled_df = SourceMix(
        assign_cyclic_weights(docs_df, [1]), budget=5, max_epochs=2
    ).sample(docs_df)
    assert sampled_df.columns == docs_df.columns
    assert_same_rows(sampled_df, [(*row, 7, 7, 7, 7, 7) for row in rows] * 2)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_literal_df(spark, [], DOCS_SCHEMA)
    assert (
        SourceMix(assign_cyclic_weights(docs_df, [1])).assign(docs_df).collect() == []
    )


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, small_data):
    sizes = defaultdict(dict)
    for doc in read_table(spark, small_data).collect():
        sizes[doc.source][doc.doc_id] = len(split_words(doc.text))
    totals = {source: sum(sizes[source].values()) for source in sorted(sizes)}
    low, high = 0, 1e9
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(2 * totals[source], scale * (5, 2, 1)[n % 3])
            for n, source in enumerate(totals)
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sum(totals.values())
            else (low, scale)
        )

    sampled_words = Counter()
    for row in source_mix(spark, small_data).collect():
        assert (row.size, row.source_size) == (
            sizes[row.source][row.doc_id],
            totals[row.source],
        )
        assert row.target == pytest.approx(targets[row.source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source].values()) / 2
        for source in sizes
    )
