"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from lendmart.llm.sketches import BottomKSketcher, to_fingerprint, from_fingerprint
from lendmart.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, get_shingles


def compute_estimated_and_exact(spark, sketcher, pairs):
    sketches_df = (
        create_literal_df(spark, pairs, "a string, b string")
        .select(*map(sketcher.sketch, "ab"))
        .toDF(*"ab")
    )
    metrics = (
        sketcher.resemblance("a", "b"),
        sketcher.containment("a", "b"),
        sketcher.distinct_count("a"),
    )
    shingle_sets = [(get_shingles(a, 5), get_shingles(b, 5)) for a, b in pairs]
    exact = [
        (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        )
        for a, b in shingle_sets
    ]
    return zip(collect_rows(sketches_df.select(*metrics)), exact, strict=True)


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    pairs = [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    pairs += [
        (generate_text(0, 100), generate_text(0, 60)),
        ("A b", "a\nB"),
        ("a b", "ab"),
    ]
    for estimates, exact in compute_estimated_and_exact(
        spark, BottomKSketcher(), pairs
    ):
        assert estimates == pytest.approx(exact)


def test_estimates_for_long_texts_are_within_three_standard_errors(spark):
    pairs = [
        (
            generate_text(n, 20_000),
            generate_text(n, 4000 * n) + " " + generate_text(9, 8000),
        )
        for n in range(6)
    ]
    for estimates, exact in compute_estimated_and_exact(
        spark, BottomKSketcher(k=400), pairs
    ):
        assert estimates[:2] == pytest.approx(exact[:2], abs=0.075)
        assert estimates[2] == pytest.approx(exact[2], rel=0.15)


def test_partial_sketches_merge_to_full_sketch_and_fingerprints_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 5000)]),
        (None, "x"),
        (None, "x"),
    ]
    sketches_df = BottomKSketcher(part_size=7).with_sketches(
        documents(spark, rows).withColumn("sketch", F.lit("replaced"))
    )
    full_sketch = BottomKSketcher(part_size=10**6).sketch("text")
    results = collect_rows(
        sketches_df.select(
            "sketch", full_sketch, from_fingerprint(to_fingerprint("sketch"))
        )
    )
    assert len(results) == len(rows) and all(
        merged == full == decoded for merged, full, decoded in results
    )


def test_merge_groups_matches_sketch_of_union(spark):
    sketcher = BottomKSketcher(k=16)
    words = generate_text(0, 1000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    sketches_df = sketcher.with_sketches(
        documents(
            spark, [*chunks, *chunks, (1, None), (None, " ".join(words)), (2, "")]
        )
    )
    merged = dict(collect_rows(sketcher.merge_groups(sketches_df, ["doc_id"])))
    assert merged[1] == merged[None] and len(merged[1]) == 16 and merged[2] == []
    assert (
        sketcher.merge_groups(
            sketcher.with_sketches(documents(spark, [])), ["doc_id"]
        ).collect()
        == []
    )
