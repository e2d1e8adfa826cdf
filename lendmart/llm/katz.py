"""A Katz backoff language model (Katz, "Estimation of probabilities from sparse data", 1987).

    P(w | h) = (c(hw) - discount(c(hw))) / c(h)     if hw was seen
             = weight(h) * P(w | h without its first word)     otherwise, with weight 1 if h was not seen either

The model uses Good-Turing discounting. The backoff weight ``weight(h)`` is the probability mass discounted in context
``h``, divided by the lower-order mass of the words not seen after ``h``, so every distribution sums to one. The mass
discounted from unigrams goes to the unknown word. No n-grams are pruned.

Counts and backoff weights are stored as one table per order, hash-partitioned on the full n-gram so that frequent words
do not cause skew. Scoring follows the recursion: each token is routed to the partition of its longest n-gram. A miss
sends two requests to the next lower order, one for the context's backoff weight and one for the shorter n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import HashTable, hash_columns, sum_by_key
from lendmart.llm.ngrams import END, FREQUENT_WORDS, count_vocabulary
from lendmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Shards,
    rebatch_matrices,
    make_message,
    deserialize_matrix,
)
from lendmart.llm.tasks import (
    select_texts_with_ids,
    map_batches,
    iter_text_slices,
    scratch_space,
)
from lendmart.sources.tables import write_table
from lendmart.sources.workspace import Scratch

# Katz treats counts above five as reliable.
MAX_DISCOUNTED_COUNT = 5
# Even reliable counts are discounted by this much, so every context reserves some mass for unseen words.
MIN_DISCOUNT = 0.01

# Sums use fixed-point arithmetic so that results do not depend on aggregation order.
_MASS_SCALE = 2**61
_SCORE_SCALE = 2**30


class _MessageKind(IntEnum):
    """Payload type of a message. The columns listed below follow the n-gram columns."""

    COUNTS = 0  # count; final tables also include the context count
    WEIGHTS = 1  # probability mass of the observed successors under this context and under the lower-order one
    LOWER_COUNTS = 2  # a subset of the next lower-order count table
    WANTS_COUNTS = 3  # requesting shard
    WANTS_PROBABILITY = 4  # requesting document ID
    WANTS_WEIGHT = 5  # requesting document ID
    WANTS_BASELINE = 6  # requesting document ID
    TOTALS = 7  # document ID and _TOTAL_COLUMNS, with no n-gram columns


_TOTAL_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute the discount for each count from 0 to the first reliable one, given the n-gram counts of counts.

    Falls back to a discount of 0.5 where sparse data makes the estimate undefined or non-positive.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    freqs = counts_of_counts.astype(float)
    with np.errstate(all="ignore"):
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1) * freqs[MAX_DISCOUNTED_COUNT + 1] / freqs[1]
        )
        adjusted = (
            (counts + 1) * freqs[counts + 1] / freqs[counts] - counts * cutoff_ratio
        ) / (1 - cutoff_ratio)
    is_valid = np.isfinite(adjusted) & (adjusted > 0) & (cutoff_ratio < 1)
    return np.array(
        [
            0,
            *np.where(is_valid, np.maximum(counts - adjusted, MIN_DISCOUNT), 0.5),
            MIN_DISCOUNT,
        ]
    )


def _discounted_probabilities(
    discounts: np.ndarray, counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    return (
        counts - discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
    ) / context_counts


class _Partition:
    """One partition of a table, hash-indexed on its first ``order`` columns."""

    def __init__(self, columns: np.ndarray, order: int):
        self._places = HashTable.of(hash_columns(columns[:order]))
        self._values = columns[order:]

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the n-grams that are present, and the value columns of those matches."""
        indices = self._places.get(hash_columns(ngrams))
        return indices >= 0, self._values.take(indices[indices >= 0], axis=1)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for shard, payload in zip(batch["shard"], batch["payload"]):
            yield shard.as_py(), deserialize_matrix(payload.as_py())


def _send_totals(
    shards: Shards, doc_ids: np.ndarray, **terms: np.ndarray
) -> pa.RecordBatch:
    """Sum the terms per document and emit them as partial totals."""
    fixed_point = (
        np.rint(term * _SCORE_SCALE) if name.endswith("score") else term
        for name, term in terms.items()
    )
    doc_ids, *sums = sum_by_key(
        np.vstack([doc_ids, *(term.astype(np.int64) for term in fixed_point)])
    )
    totals = dict.fromkeys(_TOTAL_COLUMNS, np.zeros_like(doc_ids)) | dict(
        zip(terms, sums)
    )
    return shards.send(_MessageKind.TOTALS, np.vstack([doc_ids, *totals.values()]))


class _NgramCounts(NamedTuple):
    """Materialized ``counts`` for one order (one message per shard), their discounts, and the total discounted."""

    counts: DataFrame
    discounts: np.ndarray
    freed: float


def _count(
    occurrences: DataFrame, order: int, shards: Shards, scratch: Scratch
) -> _NgramCounts:
    def aggregate_counts(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        totals = inbox.summed(_MessageKind.COUNTS, order + 1, order)
        counts_of_counts = np.bincount(
            np.minimum(totals[-1], MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )
        yield make_message(inbox.shard, _MessageKind.COUNTS, totals).append_column(
            "have", pa.array([counts_of_counts])
        )

    counts = scratch.materialize(
        shards.receive(
            occurrences, aggregate_counts, f"{MESSAGE_SCHEMA}, have array<bigint>"
        )
    )
    histogram = np.array(
        counts.agg(
            *(
                F.zeroifnull(F.sum(F.col("have")[r]))
                for r in range(MAX_DISCOUNTED_COUNT + 3)
            )
        ).first()
    )
    discounts = good_turing_discounts(histogram)
    return _NgramCounts(
        counts.drop("have"),
        discounts,
        float(np.append(discounts, MIN_DISCOUNT) @ histogram),
    )


def _project_to_lower_order(counts: DataFrame, order: int, shards: Shards) -> DataFrame:
    """Derive partial counts for the next lower order. This is exact, as every token ends one n-gram of each order."""

    def drop_first_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in _opened(batches):
            yield shards.send(
                _MessageKind.COUNTS, sum_by_key(columns[1:], order - 1), order - 1
            )

    return map_batches(counts, drop_first_word, MESSAGE_SCHEMA)


def _build_unigram_table(counts: DataFrame, n_tokens: int) -> DataFrame:
    def with_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (word, count) in _opened(batches):
            yield make_message(
                shard,
                _MessageKind.COUNTS,
                np.vstack([word, count, np.full_like(count, n_tokens)]),
                count.sum(),
            )

    return map_batches(counts, with_total, MESSAGE_SCHEMA)


def _build_ngram_table(
    stats: _NgramCounts,
    lower_stats: _NgramCounts,
    lower_table: DataFrame,
    order: int,
    n_docs: int,
    shards: Shards,
) -> DataFrame:
    """Build the count table for an order above 1, along with each partition's partial sums for the backoff weights.

    Each partition fetches the distinct contexts and suffixes of its n-grams from the lower-order table, so n-grams
    stay in their shard and the successors of a frequent context are never collected in one partition.
    """
    discounts = stats.discounts
    lower_discounts = lower_stats.discounts

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, columns in _opened(batches):
            keys = sum_by_key(
                np.hstack([columns[: order - 1], columns[1:order]]), order - 1
            )
            yield shards.send(
                _MessageKind.WANTS_COUNTS,
                np.vstack([keys, np.full_like(keys[0], shard)]),
                order - 1,
            )

    def serve_counts(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        table = _Partition(inbox.whole(_MessageKind.COUNTS, order + 1), order - 1)
        for requests in inbox.stream(_MessageKind.WANTS_COUNTS):
            found, values = table.find(requests[:-1])
            yield shards.send_to(
                requests[-1, found],
                _MessageKind.LOWER_COUNTS,
                np.vstack([requests[:-1, found], values]),
            )

    def build_partition(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        columns = inbox.whole(_MessageKind.COUNTS, order + 1)
        lower_counts = _Partition(
            inbox.whole(_MessageKind.LOWER_COUNTS, order + 1), order - 1
        )
        contexts = columns[: order - 1]
        counts = columns[-1]
        # The start-of-text context is padding rather than a counted n-gram, and occurs once per document.
        context_counts = np.full_like(counts, n_docs)
        is_interior = contexts[-1] != END
        context_counts[is_interior] = lower_counts.find(contexts[:, is_interior])[1][0]
        yield make_message(
            inbox.shard,
            _MessageKind.COUNTS,
            np.vstack([columns, context_counts]),
            counts.sum(),
        )
        probs = _discounted_probabilities(discounts, counts, context_counts)
        lower_probs = _discounted_probabilities(
            lower_discounts, *lower_counts.find(columns[1:order])[1]
        )
        masses = (np.vstack([probs, lower_probs]) * _MASS_SCALE).astype(np.int64)
        yield shards.send(
            _MessageKind.WEIGHTS,
            sum_by_key(np.vstack([contexts, masses]), order - 1),
            order - 1,
        )

    responses = shards.receive(
        map_batches(stats.counts, request_counts, MESSAGE_SCHEMA).unionByName(
            lower_table
        ),
        serve_counts,
    )
    return shards.receive(responses.unionByName(stats.counts), build_partition)


def _build_backoff_table(
    partial_masses: DataFrame, order: int, shards: Shards
) -> DataFrame:
    def aggregate_masses(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        yield make_message(
            inbox.shard,
            _MessageKind.WEIGHTS,
            inbox.summed(_MessageKind.WEIGHTS, order + 2, order),
        )

    return shards.receive(partial_masses, aggregate_masses)


@dataclass(frozen=True)
class _Scorer:
    """The scoring stages, along with the small set of model parameters that every task needs."""

    shards: Shards
    vocabulary: Broadcast
    discounts: dict[int, np.ndarray]
    unknown_probability: float

    def _baseline(self, counts: np.ndarray) -> np.ndarray:
        vocabulary = self.vocabulary.value
        return np.log10(
            (counts + 0.5)
            / (vocabulary.tokens + 0.5 * (vocabulary.distinct_tokens + 1))
        )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = self.vocabulary.value
        order = max(self.discounts)
        for ngrams in rebatch_matrices(
            vocabulary.ngrams(texts, order, doc_ids)
            for doc_ids, texts in iter_text_slices(batches)
        ):
            yield self.shards.send(_MessageKind.WANTS_PROBABILITY, ngrams, order)
            words, doc_ids = ngrams[-2:]
            yield self.shards.send(_MessageKind.WANTS_BASELINE, ngrams[-2:, words < 0])
            counts = vocabulary.counts[np.maximum(words, 0)] * (words >= 0)
            is_known = counts > 0
            baseline = self._baseline(counts) * (words >= 0)
            yield _send_totals(
                self.shards,
                doc_ids,
                n_tokens=np.ones_like(words),
                n_known=is_known,
                base_score=baseline,
            )

    def look_up(self, order: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        shards = self.shards
        counts = _Partition(inbox.whole(_MessageKind.COUNTS, order + 2), order)
        weights = _Partition(inbox.whole(_MessageKind.WEIGHTS, order + 2), order)
        for requests in inbox.stream(_MessageKind.WANTS_PROBABILITY):
            seen, values = counts.find(requests[:-1])
            yield _send_totals(
                shards,
                requests[-1, seen],
                score=np.log10(
                    _discounted_probabilities(self.discounts[order], *values)
                ),
            )
            unseen = requests[:, ~seen]
            if order > 1:
                yield shards.send(
                    _MessageKind.WANTS_WEIGHT,
                    np.delete(unseen, order - 1, axis=0),
                    order - 1,
                )
                yield shards.send(_MessageKind.WANTS_PROBABILITY, unseen[1:], order - 1)
            else:
                unknown_probs = np.full(unseen.shape[1], self.unknown_probability)
                yield _send_totals(shards, unseen[-1], score=np.log10(unknown_probs))
        for requests in inbox.stream(_MessageKind.WANTS_WEIGHT):
            seen, masses = weights.find(requests[:-1])
            unseen_mass, lower_unseen_mass = np.maximum(_MASS_SCALE - masses, 1)
            yield _send_totals(
                shards,
                requests[-1, seen],
                score=np.log10(unseen_mass / lower_unseen_mass),
            )
        for requests in inbox.stream(_MessageKind.WANTS_BASELINE) if order == 1 else ():
            seen, values = counts.find(requests[:-1])
            word_counts = np.zeros_like(requests[0])
            word_counts[seen] = values[0]
            yield _send_totals(
                shards,
                requests[-1],
                n_known=seen,
                base_score=self._baseline(word_counts),
            )
        yield from inbox.unopened()

    @staticmethod
    def add_up(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        doc_ids, n_tokens, n_known, *scores = inbox.summed(
            _MessageKind.TOTALS, 1 + len(_TOTAL_COLUMNS)
        )
        yield pa.record_batch(
            [doc_ids, n_tokens, n_known, *(s / _SCORE_SCALE for s in scores)],
            ["doc_id", *_TOTAL_COLUMNS],
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model, holding the stored n-gram counts and backoff weights for each order."""

    tables: dict[int, DataFrame]
    scorer: _Scorer

    @property
    def train_tokens(self) -> int:
        return self.scorer.vocabulary.value.tokens

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per ``doc_id`` with ``score``, the log10 probability of its words and end-of-text token.

        ``n_tokens`` counts those tokens and ``n_known`` counts the ones seen in training. ``base_score`` is their
        log10 probability under a unigram model with add-0.5 smoothing over the vocabulary and the unknown word.

        A null or empty text consists of just the end-of-text token, and long texts are never truncated. Rows with a
        null ID are dropped, rows with the same ID are summed, empty input yields no rows, and other columns are
        ignored.
        """
        scorer = self.scorer
        messages = map_batches(
            select_texts_with_ids(docs, id_column, text_column),
            scorer.ask,
            MESSAGE_SCHEMA,
        )
        for order in sorted(self.tables, reverse=True):
            messages = scorer.shards.receive(
                messages, partial(scorer.look_up, order), table=self.tables[order]
            )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        return scorer.shards.receive(messages, scorer.add_up, schema)


def fit_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: Shards | None = None,
    frequent_words: int = FREQUENT_WORDS,
) -> KatzModel:
    """Fit a Katz model on all texts and write its tables under ``model_dir``, which must be on shared storage.

    By default, ``shards`` is sized from the corpus. Texts are split on ASCII whitespace, A-Z are lowercased, and an
    end-of-text token is appended; a null or empty text consists of just that token. Duplicate rows are each counted,
    and rows with a null ID are dropped. A model fitted on an empty corpus assigns probability 1 to the unknown word.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = select_texts_with_ids(docs, id_column, text_column)
    with scratch_space(spark) as scratch:
        vocabulary = count_vocabulary(texts, scratch, frequent_words)
        vocab_bc = spark.sparkContext.broadcast(vocabulary)
        shards = shards or Shards.for_rows(spark, vocabulary.tokens)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ngrams = (
                vocab_bc.value.ngrams(text_slice, order, np.ones_like(ids))
                for ids, text_slice in iter_text_slices(batches)
            )
            for chunk in rebatch_matrices(ngrams):
                yield shards.send(_MessageKind.COUNTS, sum_by_key(chunk, order), order)

        stats = {
            order: _count(
                map_batches(texts, count_partition, MESSAGE_SCHEMA),
                order,
                shards,
                scratch,
            )
        }
        for n in range(order, 1, -1):
            stats[n - 1] = _count(
                _project_to_lower_order(stats[n].counts, n, shards),
                n - 1,
                shards,
                scratch,
            )

        unigram_table = _build_unigram_table(stats[1].counts, vocabulary.tokens)
        tables = {
            1: write_table(unigram_table, f"{model_dir}/counts_1", codec=None).read()
        }
        for n in range(2, order + 1):
            messages = _build_ngram_table(
                stats[n],
                stats[n - 1],
                tables[n - 1],
                n,
                int(vocabulary.counts[END]),
                shards,
            )
            messages, is_count = (
                scratch.materialize(messages),
                F.col("kind") == _MessageKind.COUNTS.value,
            )
            tables[n] = write_table(
                messages.filter(is_count), f"{model_dir}/counts_{n}", codec=None
            ).read()
            backoff_table = _build_backoff_table(
                messages.filter(~is_count), n - 1, shards
            )
            weights = write_table(
                backoff_table, f"{model_dir}/weights_{n - 1}", codec=None
            )
            tables[n - 1] = tables[n - 1].unionByName(weights.read())

    unknown_probability = (
        stats[1].freed / vocabulary.tokens if vocabulary.tokens else 1.0
    )
    discounts = {n: order_stats.discounts for n, order_stats in stats.items()}
    return KatzModel(tables, _Scorer(shards, vocab_bc, discounts, unknown_probability))
