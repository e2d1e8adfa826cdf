"""Encode word n-grams as integer columns that compress well."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import HashTable, sum_by_key
from lendmart.llm.parcels import rebatch_matrices
from lendmart.llm.spans import words
from lendmart.llm.tasks import map_batches, iter_text_slices
from lendmart.sources.workspace import Scratch

# End-of-text token ID, also used to pad the context before the first word.
END = 0
FREQUENT_WORDS = 2**21

_SIGN_BIT = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token IDs: the 1-based frequency rank for frequent words, or else the hash with its sign bit set.

    Only frequent words and their ``counts`` are stored. The totals cover the whole corpus, including ``END`` tokens.
    """

    ranks: HashTable
    counts: np.ndarray
    tokens: int
    distinct_tokens: int

    def ngrams(self, texts: pa.Array, order: int, labels: np.ndarray) -> np.ndarray:
        """Return the n-gram ending at each token, along with the label of the text it came from."""
        spans = words(texts)
        hashes = spans.hashes() | _SIGN_BIT
        ranks = self.ranks.get(hashes)
        columns = [
            np.insert(np.where(ranks >= 0, ranks + 1, hashes), spans.offsets[1:], END)
        ]
        while len(columns) < order:
            prev_tokens = np.roll(columns[0], 1)
            columns.insert(
                0,
                (
                    prev_tokens
                    if len(columns) == 1
                    else np.where(columns[0] == END, END, prev_tokens)
                ),
            )
        return np.vstack([*columns, np.repeat(labels, np.diff(spans.offsets) + 1)])


def count_vocabulary(
    texts: DataFrame, scratch: Scratch, frequent_words: int = FREQUENT_WORDS
) -> Vocabulary:
    """Build a vocabulary from the corpus word counts.

    A word is frequent if its relative frequency exceeds ``1 / frequent_words``, so at most ``frequent_words`` qualify.
    """

    def extract_tokens(text_slice: pa.Array) -> np.ndarray:
        hashes = np.concatenate(
            [words(text_slice).hashes() | _SIGN_BIT, np.full(len(text_slice), END)]
        )
        return np.vstack([hashes, np.ones_like(hashes)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_matrices(
            extract_tokens(text_slice) for _, text_slice in iter_text_slices(batches)
        ):
            yield pa.record_batch(list(sum_by_key(chunk)), ["word", "count"])

    partial_counts = map_batches(texts, count_partition, "word bigint, count bigint")
    counts = scratch.materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    count = F.col("count")
    is_end = F.col("word") == END
    totals = counts.agg(
        F.zeroifnull(F.sum(count)),
        F.count("*"),
        F.zeroifnull(F.sum(F.when(is_end, count))),
    )
    n_tokens, n_distinct, n_end_tokens = totals.first()
    frequent = counts.filter(~is_end & (count > n_tokens / frequent_words)).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    ranks = HashTable.of(frequent["word"].to_numpy())
    return Vocabulary(
        ranks,
        np.concatenate([[n_end_tokens], frequent["count"].to_numpy()]),
        n_tokens,
        n_distinct,
    )
