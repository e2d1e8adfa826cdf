"""Tests for word spans, hash tables and shard messaging against pure Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import parcels
from lendmart.llm.arrays import HashTable, splitmix64, sum_by_key
from lendmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Shards,
    pack,
    make_message,
    deserialize_matrix,
)
from lendmart.llm.spans import words
from lendmart.llm.tasks import map_batches
from tests.comparison import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, split_words

hypothesis_settings = settings(deadline=None, database=None)
LONGS = st.one_of(
    st.integers(-(2**63), 2**63 - 1),
    st.sampled_from([0, 254, 255, 65535, 2**32 - 1, -1]),
)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aA é\n\0", max_size=40), min_size=1))
def test_word_spans_match_regex_split_and_hash_all_bytes(texts):
    texts = [*texts, *EDGE_CASE_TEXTS, "a" * 299 + "b"]
    spans = words(pa.array(["sliced away", *texts], pa.string())[1:])
    strings = spans.strings(np.arange(len(spans.starts)))
    assert [
        strings[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])
    ] == list(map(split_words, texts))
    assert (
        len(set(strings))
        == len(set(spans.hashes()))
        == len(set(zip(strings, spans.hashes())))
    )


def test_full_hash_table_finds_only_inserted_keys():
    keys = splitmix64(np.arange(8192))
    assert HashTable.of(keys[:4096]).get(keys).tolist() == [*range(4096), *[-1] * 4096]
    assert HashTable.of(keys[:0]).get(keys[:2]).tolist() == [-1, -1]


@hypothesis_settings
@given(st.lists(st.tuples(LONGS, LONGS)), st.booleans())
def test_matrix_serialization_round_trips(rows, ascending):
    columns = (
        np.array(sorted(rows) if ascending else rows, dtype=np.int64).reshape(-1, 2).T
    )
    assert np.array_equal(deserialize_matrix(pack(columns)), columns)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(-2, 2))))
def test_sum_by_key_supports_composite_keys(keys):
    sums = sum_by_key(
        np.array([(*key, 1) for key in keys], dtype=np.int64).reshape(-1, 3).T,
        key_width=2,
    )
    assert sorted(map(tuple, sums.T)) == sorted(
        (*key, count) for key, count in Counter(keys).items()
    )


@pytest.mark.parametrize("fan_out", [2, 100])
def test_routes_rows_directly_or_via_relay_and_splits_skewed_shard(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "ROWS_PER_SHARD", 10)
    shards = Shards(5, fan_out)

    def build_stored_messages(_):
        return (
            make_message(shard, 0, np.array([[shard]]), weight=40 if shard == 3 else 1)
            for shard in range(5)
        )

    def route_batches(batches):
        for batch in batches:
            yield shards.send_to(
                batch["id"].to_numpy() % 5, 1, batch["id"].to_numpy()[None]
            )

    def process_shard(inbox):
        yield pa.record_batch(
            {"shard": inbox.whole(0, 1)[0], "ids": [inbox.whole(1, 1)[0]]}
        )

    messages_df = map_batches(spark.range(0, 200, 1, 4), route_batches, MESSAGE_SCHEMA)
    stored_df = map_batches(
        spark.range(0, 1, 1, 1), build_stored_messages, MESSAGE_SCHEMA
    )
    received = collect_rows(
        shards.receive(
            messages_df, process_shard, "shard bigint, ids array<bigint>", stored_df
        )
    )
    assert sorted((row_id, shard) for shard, ids in received for row_id in ids) == [
        (n, n % 5) for n in range(200)
    ]
    assert Counter(shard for shard, _ in received) == {0: 1, 1: 1, 2: 1, 3: 4, 4: 1}
