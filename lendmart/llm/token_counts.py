"""Compute exact token counts without a shuffle, using a two-tier lookup of the token count of each pre-token.

The first tier is a compact hash table of frequent pre-tokens, broadcast to all executors. Misses fall back to the
second tier, the Python worker's cache, which calls the tokenizer for unseen pre-tokens. The first tier is built from
a sample. Sampling affects only performance, since the counts in both tiers come from the tokenizer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.arrays import HashTable, lengths_to_offsets, sum_by_key
from lendmart.llm.parcels import rebatch_matrices
from lendmart.llm.tasks import compute_arrow_columns, map_batches, iter_text_slices
from lendmart.llm.tokenizing import SharedTokenizer

SAMPLE_DOCUMENTS = 10_000
# A table of this many entries takes 12 MB.
MAX_FREQUENT_PRETOKENS = 2**19


def build_token_count_lookup(
    texts: DataFrame, tokenizer: SharedTokenizer, sample_size: int, max_entries: int
) -> HashTable:
    """Build a token count lookup for the ``max_entries`` most frequent pre-tokens in about ``sample_size`` texts."""

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        worker = tokenizer.open()
        for _, text_slice in iter_text_slices(batches):
            spans = worker.split(text_slice)
            hashes = spans.hashes()
            yield np.vstack(
                [
                    hashes,
                    np.ones_like(hashes),
                    worker.lengths(spans, hashes, np.arange(len(hashes))),
                ]
            )

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = np.empty((3, 0), dtype=np.int64)
        for occurrences in rebatch_matrices(iter_occurrences(batches)):
            top_k = sum_by_key(np.hstack([top_k, occurrences]))
            top_k = top_k[:, np.argsort(-top_k[1])[:max_entries]]
        hashes, counts, token_totals = top_k
        yield pa.record_batch({"pretoken": hashes, "n_tokens": token_totals // counts})

    sample = texts.sample(
        min(1.0, sample_size / max(texts.count(), 1)), seed=0
    ).repartition(1)
    lookup_df = map_batches(
        sample.withColumn("doc_id", F.lit(0)),
        select_top_k,
        "pretoken bigint, n_tokens bigint",
    )
    return HashTable.of(*(column.to_numpy() for column in lookup_df.toArrow().columns))


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    frequent_pretokens: int = MAX_FREQUENT_PRETOKENS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size of the text) and ``n_tokens`` (token count using a .json or .model tokenizer).

    BOS and EOS tokens are not counted, and special-token strings follow the tokenizer library's behavior. Null and
    empty texts count as 0, and long texts are never truncated. Duplicate rows are each counted, and empty input gives
    empty output. Existing ``n_bytes`` and ``n_tokens`` columns are replaced; all other columns are preserved.
    """
    spark = docs.sparkSession
    text = F.col(quote(text_column)).cast("string")
    tokenizer = SharedTokenizer.read(spark, tokenizer_file)
    lookup = build_token_count_lookup(
        docs.select(text.alias("text")), tokenizer, sample_documents, frequent_pretokens
    )
    broadcast_lookup = spark.sparkContext.broadcast(lookup)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        worker = tokenizer.open()
        spans = worker.split(texts)
        hashes = spans.hashes()
        lengths = broadcast_lookup.value.get(hashes)
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = worker.lengths(spans, hashes, miss_indices)
        return [np.diff(lengths_to_offsets(lengths)[spans.offsets])]

    n_bytes = F.zeroifnull(F.octet_length(text)).cast("bigint")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            **compute_arrow_columns(docs, text, count_tokens, {"n_tokens": "bigint"}),
        }
    )
