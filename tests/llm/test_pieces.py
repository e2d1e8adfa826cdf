"""Tests for suffix-array encoding and decoding against the sentencepiece library."""

from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendmart.llm.pieces import SuffixArrayEncoder, decode_pieces, encode_pieces
from lendmart.llm.queries import read_table, sentence_pieces
from lendmart.llm.suffix_array import PieceMatcher, text_to_symbols
from lendmart.llm.tokenizing import CachingTokenizer, Tokens, tokenizer_path
from lendmart.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

MODEL_FILE = "piece_bpe_32k.model"
# Appending these bytes to a model file makes sentencepiece load the same pieces and scores as a unigram model.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"
FRAGMENTS = st.sampled_from([*" \n\r;=-aeinst1é▁你😀\0", "    ", "the", "ing", "===="])
hypothesis_settings = settings(deadline=None, database=None)


@cache
def build_encoders(suffix=b""):
    model_bytes = Path(tokenizer_path(MODEL_FILE)).read_bytes() + suffix
    return CachingTokenizer(
        SuffixArrayEncoder(model_bytes), capacity=256
    ), SentencePieceProcessor(model_proto=model_bytes)


@hypothesis_settings
@given(
    st.text("ab\U0010ffff", min_size=1, max_size=60),
    st.sets(st.text("ab", min_size=1, max_size=9), min_size=1),
)
def test_suffix_array_finds_all_matches_in_order(text, pieces):
    ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
    expected = [
        (a, b, ids.get(text[a:b], -1))
        for a, b in spans
        if text[a:b] in ids or b == a + 1
    ]
    assert list(zip(*PieceMatcher(ids).edges(text_to_symbols(text), -1))) == expected


@hypothesis_settings
@given(
    st.lists(
        st.lists(FRAGMENTS, max_size=60).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encode_matches_sentencepiece(texts):
    tokenizer, reference = build_encoders()
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts)


def test_unigram_segmentation_score_matches_sentencepiece():
    tokenizer, reference = build_encoders(UNIGRAM_TYPE_OVERRIDE)
    texts = generate_text(0, 300).split()
    tokens = tokenizer.encode(pa.array(texts))
    assert tokenizer.encoder.decode(tokens).to_pylist() == texts
    for ids, expected in zip(
        np.split(tokens.ids, tokens.offsets[1:-1]), reference.encode(texts)
    ):
        assert sum(map(reference.get_score, ids.tolist())) == sum(
            map(reference.get_score, expected)
        )


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31999) | st.sampled_from([0, 1, 28705])
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(sequences):
    tokenizer, reference = build_encoders()
    assert tokenizer.encoder.decode(Tokens.of(sequences)).to_pylist() == [
        reference.decode(ids) if ids else "" for ids in sequences
    ]


def test_control_token_terminates_byte_sequence():
    tokenizer, reference = build_encoders()
    pieces = ["<s>", "<unk>", "▁", "<0x20>", "<0xC3>", "<0xE2>", "<0x96>", "<0x81>"]
    sequences = [list(ids) for ids in product(reference.piece_to_id(pieces), repeat=4)]
    assert tokenizer.encoder.decode(
        Tokens.of(sequences)
    ).to_pylist() == reference.decode(sequences)


def test_edge_case_long_and_duplicate_rows_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000), "ab" * 20_000]),
        (None, "no id"),
        (4, "x"),
    ]
    docs_df = documents(spark, rows).withColumn("piece_ids", F.lit("replaced"))
    round_trip_df = decode_pieces(
        encode_pieces(docs_df, tokenizer_path(MODEL_FILE), verify=True),
        tokenizer_path(MODEL_FILE),
    )
    expected_ids = build_encoders()[1].encode([text or "" for _, text in rows])
    assert_same_rows(
        round_trip_df,
        [
            (*row, ids, len(ids), True, row[1] or "")
            for row, ids in zip(rows, expected_ids)
        ],
    )
    assert (
        encode_pieces(documents(spark, []), tokenizer_path(MODEL_FILE)).collect() == []
    )


def test_decode_handles_missing_and_out_of_range_ids(spark):
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([None, -3, 32000],)], "piece_ids array<int>"
    )
    assert_same_rows(
        decode_pieces(ids_df, tokenizer_path(MODEL_FILE)).select("decoded"),
        [("",), ("",), (" ⁇ " * 3,)],
    )


def test_sentence_pieces_query_matches_sentencepiece(spark, small_data):
    docs = read_table(spark, small_data).collect()
    encoded_df = sentence_pieces(spark, small_data).select(
        "doc_id", "piece_ids", "round_trip"
    )
    assert_same_rows(
        encoded_df,
        [(doc.doc_id, build_encoders()[1].encode(doc.text), True) for doc in docs],
    )
