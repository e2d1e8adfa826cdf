"""Tokenization with a per-worker pre-token cache.

A pre-token is a text span whose boundaries no token crosses, such as a word with its leading space. Encoding a text is
equivalent to concatenating the tokens of its pre-tokens, so a worker only encodes each distinct pre-token once. The
cache is keyed by a 64-bit hash of the pre-token.
"""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from lendmart.llm.arrays import HashTable, lengths_to_offsets, concat_ranges
from lendmart.llm.piece_model import PieceModel
from lendmart.llm.spans import Spans, pretokenize

# A full cache takes about 110 MB.
PRETOKEN_CACHE_CAPACITY = 2**21

_PRETOKENS_PER_CALL = 200

# Split rules are (preceding bytes, following bytes) pairs. Most tokenizers split at word ends and before punctuation.
_VISIBLE_BYTES = bytes(range(0x21, 0x100))
_DEFAULT_SPLIT_RULES = (
    (_VISIBLE_BYTES, b" "),
    (_VISIBLE_BYTES, b"\n"),
    (string.ascii_letters.encode(), b'.,;:!?)"#$%&*'),
)
_PROBE_TEXT = 'It\'s  12.5% done,\n\n\tnaïve e\u0301 (ΟΔΟΣ) 你好!\n x  y\nz. a; b: c! d? (e) "f" g# h$ i% j&k l* \n'


class Tokens(NamedTuple):
    """Flattened token ``ids`` for a batch of texts. The tokens of text ``i`` start at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> "Tokens":
        return cls(
            np.fromiter(chain.from_iterable(id_lists), np.int32),
            lengths_to_offsets([len(ids) for ids in id_lists]),
        )


class Encoder(Protocol):
    """A tokenizer that can encode pre-tokens independently once text is normalized and split per ``may_cut``."""

    may_cut: np.ndarray

    def normalize(self, texts: pa.Array) -> pa.Array: ...

    def encode(self, pretokens: list[str]) -> Tokens: ...


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file. Adds no special tokens and disables truncation and padding.

    Only the default split rules that preserve the tokenization of a probe text are enabled.
    """

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.post_processor = None
        self.may_cut = np.zeros((256, 256), dtype=bool)
        for before, after in _DEFAULT_SPLIT_RULES:
            candidate_mask = self.may_cut.copy()
            candidate_mask[np.ix_(list(before), list(after))] = True
            spans = pretokenize(pa.array([_PROBE_TEXT]), candidate_mask)
            encodings = map(self._encoding, spans.strings(np.arange(len(spans.starts))))
            if [
                token for encoding in encodings for token in encoding.ids
            ] == self._encoding(_PROBE_TEXT).ids:
                self.may_cut = candidate_mask

    def _encoding(self, text: str) -> Encoding:
        return self._library.encode(text, add_special_tokens=False)

    def normalize(self, texts: pa.Array) -> pa.Array:
        return texts

    def encode(self, pretokens: list[str]) -> Tokens:
        # Each call costs as much as encoding several words, so concatenate pre-tokens that meet at a valid split point.
        byte_offsets = lengths_to_offsets(
            pc.binary_length(pa.array(pretokens)).to_numpy()
        )[:-1]
        is_split_point = np.isin(
            byte_offsets,
            pretokenize(pa.array(["".join(pretokens)]), self.may_cut).starts,
        )
        is_batch_start = ~is_split_point | (
            np.arange(len(pretokens)) % _PRETOKENS_PER_CALL == 0
        )
        batch_bounds = [*np.flatnonzero(is_batch_start).tolist(), len(pretokens)]
        char_offsets = lengths_to_offsets(list(map(len, pretokens)))
        ids, token_starts = [], []
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            encoding = self._encoding("".join(pretokens[start:end]))
            ids.append(np.array(encoding.ids, dtype=np.int32))
            token_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                + char_offsets[start]
            )
        return Tokens(
            np.concatenate(ids),
            np.searchsorted(np.concatenate(token_starts), char_offsets),
        )


class ModelEncoder:
    """Encoder for a ``sentencepiece`` model file. Adds no BOS or EOS tokens."""

    def __init__(self, content: bytes):
        model = PieceModel(content)
        self.normalize = model.normalize
        self._library = model.library_for_normalized_text()
        self.may_cut = model.possible_cuts()

    def encode(self, pretokens: list[str]) -> Tokens:
        return Tokens.of(self._library.encode(pretokens, num_threads=1))


class CachingTokenizer:
    """Encoder wrapper that caches token IDs by pre-token. The cache is cleared when full."""

    def __init__(self, encoder: Encoder, capacity: int = PRETOKEN_CACHE_CAPACITY):
        self.encoder, self._capacity = encoder, capacity
        self._empty(capacity)

    def split(self, texts: pa.Array) -> Spans:
        """Normalize the texts and split them into pre-tokens."""
        return pretokenize(self.encoder.normalize(texts), self.encoder.may_cut)

    def lengths(
        self, spans: Spans, hashes: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token selected by ``indices``."""
        entries = self._entries(spans, hashes, indices)
        return self._offsets[entries + 1] - self._offsets[entries]

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize full texts. Null texts produce no tokens."""
        spans = self.split(texts)
        entries = self._entries(spans, spans.hashes(), np.arange(len(spans.starts)))
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        return Tokens(
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[spans.offsets],
        )

    def _empty(self, capacity: int) -> None:
        self._table, self._count = HashTable(capacity), 0
        self._ids, self._offsets = np.empty(0, dtype=np.int32), np.zeros(
            capacity + 1, dtype=np.int64
        )

    def _entries(
        self, spans: Spans, hashes: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        if (
            self._count + len(indices) > self._capacity
            or self._offsets[self._count] > 6 * self._capacity
        ):
            self._empty(max(self._capacity, len(indices)))
        entries = self._table.get(hashes[indices])
        misses = np.flatnonzero(entries < 0)
        if len(misses):
            keys, first_indices, inverse = np.unique(
                hashes[indices[misses]], return_index=True, return_inverse=True
            )
            entries[misses] = self._count + inverse
            self._add(
                keys, self.encoder.encode(spans.strings(indices[misses[first_indices]]))
            )
        return entries

    def _add(self, keys: np.ndarray, tokens: Tokens) -> None:
        used = self._offsets[self._count]
        new_count = self._count + len(keys)
        if used + len(tokens.ids) > len(self._ids):
            self._ids = np.concatenate(
                [
                    self._ids[:used],
                    np.empty(len(tokens.ids) + used // 4, dtype=np.int32),
                ]
            )
        self._ids[used : used + len(tokens.ids)] = tokens.ids
        self._offsets[self._count : new_count + 1] = used + tokens.offsets
        self._table.put(keys, np.arange(self._count, new_count))
        self._count = new_count


@lru_cache(maxsize=1)
def _get_worker_tokenizer(
    encoder: Callable[[bytes], Encoder], content: bytes, capacity: int
) -> CachingTokenizer:
    return CachingTokenizer(encoder(content), capacity)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file broadcast to executors. Each Python worker loads it once and reuses its cache across tasks."""

    encoder: Callable[[bytes], Encoder]
    content: Broadcast
    capacity: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        encoder: Callable[[bytes], Encoder] | None = None,
        capacity: int = PRETOKEN_CACHE_CAPACITY,
    ) -> "SharedTokenizer":
        """Broadcast a local file. By default, infer the encoder from its extension (``.model`` or ``.json``)."""
        encoder = encoder or (
            ModelEncoder if Path(path).suffix == ".model" else JsonEncoder
        )
        return cls(
            encoder, spark.sparkContext.broadcast(Path(path).read_bytes()), capacity
        )

    def open(self) -> CachingTokenizer:
        return _get_worker_tokenizer(self.encoder, self.content.value, self.capacity)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
