"""NumPy utilities for use inside Spark tasks. Hashes are signed 64-bit integers, like Spark's."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers (Steele, Lea and Flood, 2014)."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def hash_columns(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a row-wise hash of equal-length columns. Column order affects the result."""
    hashes = seed
    for column in columns:
        hashes = splitmix64(column + hashes)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sum_by_key(columns: np.ndarray, key_width: int = 1) -> np.ndarray:
    """Group by the first ``key_width`` columns and sum the rest. The result is sorted by its first column."""
    keys = columns[0] if key_width == 1 else hash_columns(columns[:key_width])
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    sums = (
        np.add.reduceat(column[order], group_starts) for column in columns[key_width:]
    )
    groups = np.vstack([columns[:key_width].take(order[group_starts], axis=1), *sums])
    return groups if key_width == 1 else groups.take(np.argsort(groups[0]), axis=1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


class HashTable:
    """Maps up to ``capacity`` hashes to non-negative integers, using two flat arrays with linear probing."""

    def __init__(self, capacity: int):
        n_slots = 1 << (2 * capacity - 1).bit_length()
        self._keys = np.zeros(n_slots, dtype=np.int64)
        self._values = np.full(n_slots, -1, dtype=np.int32)
        self._mask = n_slots - 1

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> "HashTable":
        """Build a table from distinct keys. Values default to the keys' indices."""
        table = cls(len(keys))
        table.put(keys, np.arange(len(keys)) if values is None else values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = keys & self._mask
        result = self._values[slots]
        pending = np.flatnonzero((result >= 0) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            result[pending] = values = self._values[slots]
            collisions = np.flatnonzero(
                (values >= 0) & (self._keys[slots] != keys[pending])
            )
            pending = pending[collisions]
            slots = slots[collisions]
        return result

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        slots = keys & self._mask
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask
