"""Tests for the ordinal quality classifier: parameter recovery, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.llm.ordinal import SparseRows, fit_cumulative_link
from lendmart.llm.quality import fit_quality_model
from lendmart.llm.queries import (
    CLEAN,
    JUNK,
    TOXIC,
    labels_to_ratings,
    quality_grades,
    read_table,
)
from lendmart.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

RATINGS_SCHEMA = "doc_id bigint, grade double"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -1, 0])
    thresholds = np.array([-2, -0.5, 0, 2.5])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseRows(len(features), *np.nonzero(features), features.ravel()), levels, 3
    )
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *thresholds], atol=0.08
    )


def test_model_ranks_held_out_grades_and_retains_clean_documents(spark, medium_data):
    docs_df = read_table(spark, medium_data)
    ratings_df = labels_to_ratings(read_table(spark, medium_data, "labels"))
    held_out = F.pmod(F.hash("doc_id"), 4) == 0
    model = fit_quality_model(docs_df, ratings_df.filter(~held_out))
    graded_df = model.grade(docs_df, CLEAN).join(ratings_df.filter(held_out), "doc_id")
    means_df = graded_df.groupBy("grade").agg(
        F.avg("expected_grade"), F.avg(F.expr("int(tail_probability >= 0.5)"))
    )
    _, mean_grades, retention_rates = zip(*sorted(collect_rows(means_df)))
    assert mean_grades[JUNK] < 0.5 < mean_grades[TOXIC] < 1.6 < mean_grades[CLEAN]
    assert (
        retention_rates[JUNK] < 0.1
        and retention_rates[TOXIC] < 0.5
        and retention_rates[CLEAN] > 0.97
    )


def test_grades_edge_case_long_and_duplicate_rows(spark):
    # "zork" is a placeholder for a toxic word, and uppercase text simulates junk.
    transforms = {
        1: lambda text: text.upper().replace(" ", "!! "),
        3: lambda text: f"{text} zork",
        5: str,
    }
    grades = [(1, 3, 5, 5)[n % 4] for n in range(200)]
    docs_df = documents(
        spark,
        [
            *(
                (n, transforms[grade](generate_text(n, 60)))
                for n, grade in enumerate(grades)
            ),
            (0, None),
        ],
    )
    ratings_df = create_literal_df(
        spark,
        [*enumerate(grades), (0, 1), (1, None), (None, 9), (999, 9)],
        RATINGS_SCHEMA,
    )
    model = fit_quality_model(docs_df, ratings_df, max_examples=150)
    assert model.grades.tolist() == [1, 3, 5]

    clean_rows = [
        (20, generate_text(500, 100_000)),
        (None, generate_text(501, 50)),
        (None, generate_text(501, 50)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_rows,
        (21, generate_text(500, 100_000) + " Zork!"),
    ]
    docs_df = documents(spark, rows).withColumn("expected_grade", F.lit("own"))
    predictions = {
        row[0]: row[2:] for row in collect_rows(model.grade(docs_df, min_grade=4))
    }
    assert predictions[0] == predictions[1] == predictions[3] == (1.0, 0.0)
    assert predictions[21][0] == pytest.approx(3, abs=0.5)
    assert all(
        1 <= expected_grade <= 5 and 0 <= tail_prob <= 1
        for expected_grade, tail_prob in predictions.values()
    )
    assert_same_rows(
        model.select(docs_df.filter("ifnull(doc_id, 20) >= 20"), 4),
        [(*row, "own") for row in clean_rows],
    )


def test_model_without_ratings_returns_null_grades_and_retains_all_rows(spark):
    model = fit_quality_model(
        documents(spark, []), create_literal_df(spark, [], RATINGS_SCHEMA)
    )
    docs_df = documents(spark, [(1, "a text")])
    assert collect_rows(model.grade(docs_df, 1)) == [(1, "a text", None, None)]
    assert collect_rows(model.select(docs_df, 1)) == [(1, "a text")]
    assert collect_rows(model.grade(documents(spark, []), 1)) == []


def test_quality_grades_query_classifies_every_document(spark, small_data):
    predictions = quality_grades(spark, small_data).collect()
    assert len(predictions) == read_table(spark, small_data).count()
    assert all(row.kept == (row.tail_probability >= 0.5) for row in predictions)
