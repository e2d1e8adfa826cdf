"""Tests for token counting and the token store against the reference tokenizer libraries."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendmart.llm import rans
from lendmart.llm.queries import read_table, stored_tokens, token_counts
from lendmart.llm.token_counts import with_token_counts
from lendmart.llm.token_store import Block, TokenStore
from lendmart.llm.tokenizing import (
    CachingTokenizer,
    JsonEncoder,
    ModelEncoder,
    tokenizer_path,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

BYTE_LEVEL, WORD_LEVEL, PIECES = FILES = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)
FRAGMENTS = st.sampled_from([*" \n\t.,'s1É ́ ▁你\x1c", "  ", "the", "<|endoftext|>"])


@cache
def library(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def make_small_cache_tokenizer(name):
    encoder_cls = ModelEncoder if name == PIECES else JsonEncoder
    return CachingTokenizer(
        encoder_cls(Path(tokenizer_path(name)).read_bytes()), capacity=64
    )


def expected_store_records(rows):
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    sequences = [[*library(BYTE_LEVEL)(text), 0] for _, text in sorted_docs]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(
            sorted_docs, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS, max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_pretoken_caching_matches_full_text_tokenization(name, texts):
    ids, offsets = make_small_cache_tokenizer(name).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library(name), texts)
    )


@pytest.mark.parametrize("name", FILES)
def test_counts_are_exact_in_both_tiers_for_edge_case_long_and_duplicate_rows(
    spark, name
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000), generate_text(1, 500)]),
        (None, "no id"),
        (4, "x"),
    ]
    docs_df = documents(spark, rows).withColumn("n_tokens", F.lit("replaced"))
    counts_df = with_token_counts(docs_df, tokenizer_path(name), frequent_pretokens=50)
    expected = [
        (*row, len(library(name)(row[1] or "")), len((row[1] or "").encode()))
        for row in rows
    ]
    assert_same_rows(counts_df, expected)


def test_token_counts_query_does_not_shuffle(spark, small_data):
    counts_df = token_counts(spark, small_data)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    docs = read_table(spark, small_data).select("doc_id", "text").collect()
    lengths = [
        (doc_id, len(text.encode()), len(library(WORD_LEVEL)(text)))
        for doc_id, text in docs
    ]
    assert_same_rows(counts_df, [(*row, row[-1] > 2048) for row in lengths])


@pytest.mark.parametrize("length", [1, 2, 511, 513, 1_100_000])
@pytest.mark.parametrize("vocabulary", [1, 70_000])
def test_rans_round_trips_from_any_checkpoint_and_compresses_near_entropy(
    length, vocabulary
):
    symbols = np.random.default_rng(length).zipf(1.2, length) % vocabulary
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.from_counts(counts)
    encoded = rans.encode(symbols, table)
    for start, end in [(0, length), (length // 2, length), (length - 1, length)]:
        assert np.array_equal(
            rans.decode(encoded, table, start, end), symbols[start:end]
        )
    assert (
        encoded.words.nbytes <= 1.01 * np.log2(length / counts[symbols]).sum() / 8 + 4
    )


def test_detects_corrupt_block_and_mismatched_frequency_table():
    symbols = np.arange(3000) % 7
    table = rans.FrequencyTable.from_counts(np.bincount(symbols))
    encoded = rans.encode(symbols, table)
    data = Block(0, np.array([1]), np.array([3000]), encoded).to_bytes(table)
    # Deliberately corrupted: one flipped bit, and a truncated block.
    for corrupted in (data[:99] + bytes([data[99] ^ 1]) + data[100:], data[:10]):
        with pytest.raises(rans.CorruptBlockError):
            Block.from_bytes(corrupted, table)
    with pytest.raises(rans.CorruptBlockError):
        Block.from_bytes(data, rans.FrequencyTable.from_counts(np.arange(7)))
    with pytest.raises(rans.CorruptBlockError):
        rans.decode_from_checkpoint(
            encoded._replace(words=encoded.words[::-1]), table, 0
        )


def test_store_round_trips_edge_case_long_and_duplicate_rows_in_order(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        generate_text(0, 250_000),
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(40)),
    ]
    rows = [
        *enumerate(texts, start=-5),
        (None, "no id"),
        (7, "again"),
        (7, "again"),
        (2**62, "last"),
    ]
    docs_df = documents(spark, rows).withColumn("part", F.lit("ignored"))
    store = TokenStore(spark, str(tmp_path)).write(
        docs_df, tokenizer_path(BYTE_LEVEL), 0, tokens_per_block=1000
    )
    expected = expected_store_records(rows)
    assert_same_rows(store.read(), expected)
    assert_same_rows(
        store.read(between=(-3, 9)), [row for row in expected if -3 <= row[0] <= 9]
    )

    files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    offsets = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(offsets) > len(files) > 1 and offsets == sorted(offsets)


def test_stored_tokens_query_returns_expected_metadata(spark, small_data):
    expected = expected_store_records(
        read_table(spark, small_data).select("doc_id", "text").collect()
    )
    assert_same_rows(stored_tokens(spark, small_data), [row[:-1] for row in expected])


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    assert with_token_counts(empty_df, tokenizer_path(WORD_LEVEL)).collect() == []
    assert (
        TokenStore(spark, str(tmp_path))
        .write(empty_df, tokenizer_path(BYTE_LEVEL), 0)
        .read()
        .collect()
        == []
    )
