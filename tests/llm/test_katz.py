"""Tests for the Katz model against a recursive, dict-based reference that sums over the vocabulary for backoff weights."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.llm.katz import MIN_DISCOUNT, fit_katz, good_turing_discounts
from lendmart.llm.parcels import Shards
from lendmart.llm.queries import language_model_scores, read_table
from tests.comparison import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.successors[ngram[start:-1]][ngram[-1]] += 1
        count_of_counts = np.zeros((order, 7))
        for context, counts in self.successors.items():
            count_of_counts[len(context)] += np.bincount(
                [count for count in counts.values() if count < 7] + [0], minlength=7
            )
        self.discounts = [good_turing_discounts(row) for row in count_of_counts]
        self.weight, self.probability = cache(self.weight), cache(self.probability)
        self.total = cache(lambda context: self.successors[context].total())

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return zip(*(tokens[shift:] for shift in range(self.order)))

    def weight(self, context):
        leftover_mass = 1 - math.fsum(
            self.probability(context, word) for word in self.successors[context]
        )
        lower_order_mass = (
            math.fsum(
                self.probability(context[1:], word) for word in self.successors[context]
            )
            if context
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def probability(self, context, word):
        if count := self.successors[context][word]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.total(
                context
            )
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def totals(self, text):
        unigrams = self.successors[()]
        ngrams = list(self.ngrams(text))
        unigram_score = sum(
            math.log10(
                (unigrams[ngram[-1]] + 0.5)
                / (self.total(()) + 0.5 * (len(unigrams) + 1))
            )
            for ngram in ngrams
        )
        katz_score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return np.array(
            [
                len(ngrams),
                sum(ngram[-1] in unigrams for ngram in ngrams),
                unigram_score,
                katz_score,
            ]
        )


def test_total_discount_equals_singleton_ngram_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
    assert discounts[:6] @ count_of_counts[:6] == pytest.approx(1000)
    assert good_turing_discounts(np.array([0, 3, 0, 0, 0, 0, 0])).tolist() == [
        0,
        *[0.5] * 5,
        MIN_DISCOUNT,
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_for_edge_case_long_and_duplicate_rows(
    spark, tmp_path, order
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "x",
        *(generate_text(seed, 120, vocabulary=400) for seed in range(40)),
    ]
    rows = [
        *enumerate(
            [
                *train_texts[:20],
                generate_text(99, 30_000, vocabulary=600),
                "never seen at all",
            ]
        ),
        (4, "x"),
        (None, "x"),
    ]
    train_df = documents(spark, enumerate(train_texts)).withColumn(
        "shard", F.lit("ignored")
    )
    model = fit_katz(
        train_df, str(tmp_path), order, shards=Shards(3), frequent_words=200
    )

    reference = ReferenceKatzModel(train_texts, order)
    expected = defaultdict(int)
    for doc_id, text in rows[:-1]:
        expected[doc_id] += reference.totals(text)
    actual = sorted(collect_rows(model.score(documents(spark, rows))))
    np.testing.assert_allclose(
        actual, [(doc_id, *totals) for doc_id, totals in expected.items()], rtol=1e-8
    )

    for context in [*list(reference.successors)[:60], (UNKNOWN,) * (order - 1)]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.successors[()], UNKNOWN]
        ) == pytest.approx(1)


def test_model_fit_on_empty_input_treats_all_words_as_unknown(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path), shards=Shards(2))
    assert collect_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert collect_rows(model.score(documents(spark, []))) == []


def test_language_model_scores_query_excludes_held_out_documents_from_training(
    spark, small_data
):
    docs = sorted(collect_rows(read_table(spark, small_data).select("doc_id", "text")))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs}
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if not held_out[doc_id]], order=2
    )
    expected = [
        (
            doc_id,
            held_out[doc_id],
            *np.insert(reference.totals(text), 2, reference.total(())),
        )
        for doc_id, text in docs
    ]
    np.testing.assert_allclose(
        sorted(collect_rows(language_model_scores(spark, small_data))),
        expected,
        rtol=1e-8,
    )
