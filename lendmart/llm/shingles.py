"""Documents as sets of hashed word n-grams, and the arithmetic of a Jaccard threshold."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendmart.llm.arrays import hash_columns, lengths_to_offsets, concat_ranges
from lendmart.llm.spans import words


class ShingleSets(NamedTuple):
    """The distinct shingles of some texts as 64-bit hashes, ascending within each text."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Runs of ``width`` words. A shorter text is one shingle, and a text without words has none."""
        spans = words(texts)
        lengths = np.diff(spans.offsets)
        firsts = lengths_to_offsets(lengths + width - 1)
        padded = np.zeros(firsts[-1] + width, dtype=np.int64)
        padded[concat_ranges(firsts[:-1], lengths)] = spans.hashes()
        windows = hash_columns(padded[shift:][: firsts[-1]] for shift in range(width))

        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        shingles = windows[concat_ranges(firsts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for own in np.split(shingles, offsets[1:-1]):
            own.sort()
        is_new = np.ones(len(shingles) + 1, dtype=bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        kept = np.flatnonzero(is_new)
        return cls(shingles[kept[:-1]], np.searchsorted(kept, offsets))

    def summary(self) -> dict[str, pa.Array]:
        """The size of each set, and a ``digest`` of 128 bits that equal sets share."""
        digests = [
            hashlib.sha256(own).digest()[:16]
            for own in np.split(self.shingles, self.offsets[1:-1])
        ]
        return {
            "n_shingles": pa.array(np.diff(self.offsets)),
            "digest": pa.array(digests),
        }


@dataclass(frozen=True)
class Threshold:
    """A least Jaccard similarity, compared in whole numbers. The tests take columns or arrays alike."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        """Whether two sets of these sizes with this overlap are similar."""
        return (
            overlap * (self.numerator + self.denominator)
            >= (size + other_size) * self.numerator
        )

    def can_be_met(self, overlap, size):
        """Whether any set with this overlap could be similar to one of this size."""
        return overlap * self.denominator >= size * self.numerator
