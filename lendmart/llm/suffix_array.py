"""Find all occurrences of vocabulary pieces in a batch of strings using a suffix array built over the batch."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from lendmart.llm.arrays import concat_ranges


class LatticeEdges(NamedTuple):
    """Piece matches, sorted by end position and then by descending length."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


def text_to_symbols(text: str) -> np.ndarray:
    """Convert text to code points offset by one, reserving 0 as the string separator."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4") + np.uint32(1)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least the first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        # Pack as many ranks as fit into one integer sort key to compare them at once.
        bits = max(1, int(ranks.max()).bit_length())
        keys = ranks.copy()
        ranks_per_key = min(63 // bits, -(-depth // prefix_length))
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= bits
            keys[:-shift] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


class PieceMatcher:
    """Matches vocabulary pieces, given as a piece-to-id mapping, by binary search over a suffix array."""

    def __init__(self, pieces: Mapping[str, int]):
        self._ids = np.array(list(pieces.values()))
        self._lengths = np.array([len(piece) for piece in pieces])
        self._depth = int(self._lengths.max())
        self._rows = np.zeros((len(pieces), self._depth), dtype=np.uint32)
        self._rows[np.arange(self._depth) < self._lengths[:, None]] = text_to_symbols(
            "".join(pieces)
        )

    def edges(self, symbols: np.ndarray, fallback_id: int) -> LatticeEdges:
        """Find all matches in the output of ``text_to_symbols``. Out-of-vocabulary symbols get ``fallback_id``."""
        is_present = np.zeros(0x110001, dtype=bool)
        is_present[symbols] = is_present[0] = True
        candidates = np.flatnonzero(is_present[self._rows].all(axis=1))
        patterns = self._rows[candidates]
        lengths = self._lengths[candidates]

        # Suffixes that start with a piece sort between that piece and the piece with its last symbol incremented.
        suffixes = suffix_array(symbols, self._depth)
        lower_bounds = self._first_not_below(patterns, symbols, suffixes)
        patterns[np.arange(len(patterns)), lengths - 1] += 1
        counts = self._first_not_below(patterns, symbols, suffixes) - lower_bounds
        starts = suffixes[concat_ranges(lower_bounds, counts)]
        match_lengths = np.repeat(lengths, counts)

        is_unknown = np.ones(len(symbols), dtype=bool)
        is_unknown[starts[match_lengths == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        starts, ends = np.concatenate([starts, unknown]), np.concatenate(
            [starts + match_lengths, unknown + 1]
        )
        piece_ids = np.concatenate(
            [
                np.repeat(self._ids[candidates], counts),
                np.full(len(unknown), fallback_id),
            ]
        )
        order = np.argsort(ends * self._depth - (ends - starts))
        return LatticeEdges(starts[order], ends[order], piece_ids[order])

    def _first_not_below(
        self, patterns: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Find each pattern's lower bound in the suffix array with a vectorized binary search."""
        dtype = f"U{self._depth}"
        padded = np.concatenate([symbols, np.zeros(self._depth, dtype=np.uint32)])
        prefixes = np.ndarray(len(symbols), dtype, padded, strides=(4,))
        search_keys = patterns.view(dtype).ravel()
        lower_bounds = np.zeros(len(patterns), dtype=np.int64)
        range_size = len(suffixes) + 1
        while range_size > 1:
            half = range_size // 2
            lower_bounds += half * (
                prefixes[suffixes[lower_bounds + half - 1]] < search_keys
            )
            range_size -= half
        return lower_bounds
