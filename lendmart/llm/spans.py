"""Split a batch of texts into words or pre-tokens and hash them without allocating a Python string for each."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
)

_PADDING = np.zeros(8, dtype=np.uint8)
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
).view(np.int64)


class Spans(NamedTuple):
    """Byte ranges in the UTF-8 ``data`` of a batch of texts. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
        chunks = np.ndarray(
            len(self.data) - 7, dtype="<i8", buffer=self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_spans] - 1) // 8
        offsets = lengths_to_offsets(n_extra)
        span = long_spans[offsets_to_segment_ids(offsets)]
        byte_pos = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        extra_chunks = (
            chunks[self.starts[span] + byte_pos]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span] - byte_pos, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(splitmix64(extra_chunks) + byte_pos), offsets[:-1]
        )
        return splitmix64(hashes + lengths)

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the spans at the given indices to strings."""
        data = self.data.tobytes()
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in bounds]


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, padded with eight zeros, and the text offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset
    )
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, _PADDING]), offsets - offsets[0]


def encode_utf8_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``encode_utf8``, but append a space to each text so that words cannot cross text boundaries."""
    return encode_utf8(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def split_on_whitespace(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split the output of ``encode_utf8_with_separators`` on ASCII whitespace."""
    text = data[: offsets[-1]]
    in_word = (text != 0x20) & (text - np.uint8(0x09) > 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def words(texts: pa.Array) -> Spans:
    """Lowercase ASCII letters and split the texts into words on ASCII whitespace."""
    return split_on_whitespace(*encode_utf8_with_separators(pc.ascii_lower(texts)))


def pretokenize(texts: pa.Array, can_split: np.ndarray) -> Spans:
    """Split the texts between adjacent bytes ``a`` and ``b`` wherever ``can_split[a, b]`` is true, keeping all bytes.

    Never splits after a character with lead byte C2, E1, E2 or E3, since it could be non-ASCII whitespace.
    """
    data, offsets = encode_utf8(texts)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary = np.concatenate([[False], can_split.ravel().take(byte_pairs)])
    is_boundary[offsets[-1] :] = False
    candidates = np.flatnonzero(is_boundary)
    is_boundary[candidates] = (data[candidates - 2] != 0xC2) & (
        data[candidates - 3] - np.uint8(0xE1) > 2
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )
