"""Static rANS (range asymmetric numeral systems) entropy coder for token ids.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Symbol ``i`` of a
block is assigned to lane ``i mod lanes``. Each lane has a 64-bit state; all lanes advance in lockstep and share one
stream of 32-bit words. Periodic checkpoints record the states and stream position, so decoding can start at any of them.
"""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lendmart.llm.arrays import lengths_to_offsets

MAX_LANES = 1024
# A checkpoint takes 8 bytes per lane, so at this interval the overhead is 1/8 bit per symbol.
STEPS_PER_CHECKPOINT = 512

_STATE_LOWER_BOUND = 2**32


class CorruptBlockError(ValueError):
    """Raised when stored tokens do not match their checksum or frequency table."""


class FrequencyTable:
    """Normalized symbol frequencies. The ``frequencies`` must sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self.bits = int(frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(frequencies.astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts, giving every observed symbol a nonzero frequency. At least one count must be positive."""
        n_observed = np.count_nonzero(counts)
        total = 1 << max(12, int(n_observed).bit_length() + 5)
        frequencies = (counts / counts.sum() * (total - n_observed)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def checkpoint_dtype(n_lanes: int) -> np.dtype:
    """Return the checkpoint dtype: stream position, CRC-32 of the ids up to the next checkpoint, and lane states."""
    return np.dtype(
        [("position", "<u4"), ("crc32", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def compute_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


class EncodedBlock(NamedTuple):
    """A block of ``length`` symbols encoded as a stream of ``words``, with a checkpoint every ``stride`` symbols."""

    length: int
    stride: int
    checkpoints: np.ndarray
    words: np.ndarray


def encode(symbols: np.ndarray, table: FrequencyTable) -> EncodedBlock:
    """Encode a non-empty array of symbols. They are processed in reverse so that they decode in the original order."""
    n_lanes = min(MAX_LANES, -(-len(symbols) // STEPS_PER_CHECKPOINT))
    stride = n_lanes * STEPS_PER_CHECKPOINT
    frequencies = table.frequencies[symbols]
    starts = table.starts[symbols]
    if not frequencies.all():
        raise ValueError("a symbol has no share in the frequency table")
    checkpoints = np.zeros(-(-len(symbols) // stride), dtype=checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _STATE_LOWER_BOUND, dtype=np.uint64)
    emitted = []
    word_count = 0
    for offset in reversed(range(0, len(symbols), n_lanes)):
        frequency = frequencies[offset : offset + n_lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (64 - table.bits) >= frequency)
        emitted.append(state[renorm_lanes].astype("<u4"))
        word_count += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.bits) + remainder + starts[offset : offset + n_lanes]
        )
        if offset % stride == 0:
            checkpoints[offset // stride] = (
                word_count,
                compute_crc32(symbols[offset : offset + stride]),
                states,
            )
    checkpoints["position"] = word_count - checkpoints["position"]
    return EncodedBlock(
        len(symbols), stride, checkpoints, np.concatenate(emitted[::-1])
    )


def decode_from_checkpoint(
    block: EncodedBlock, table: FrequencyTable, checkpoint_index: int
) -> np.ndarray:
    """Decode the symbols from one checkpoint to the next, independently of any earlier data."""
    position, checksum, states = block.checkpoints[checkpoint_index].item()
    states = np.array(states, dtype=np.uint64)
    symbols = np.empty(
        min(block.stride, block.length - checkpoint_index * block.stride),
        dtype=np.int32,
    )
    for offset in range(0, len(symbols), len(states)):
        state = states[: len(symbols) - offset]
        slot = state & ((1 << table.bits) - 1)
        symbols[offset : offset + len(state)] = symbol = table.symbol_of_slot[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[symbol] * (state >> table.bits)
            + slot
            - table.starts[symbol]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if position + len(renorm_lanes) > len(block.words):
            raise CorruptBlockError("the coded stream ends too soon")
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | block.words[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if compute_crc32(symbols) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return symbols


def decode(
    block: EncodedBlock, table: FrequencyTable, start: int, end: int
) -> np.ndarray:
    """Decode the non-empty symbol range ``[start, end)``, reading only the checkpoint intervals that overlap it."""
    checkpoint_indices = range(start // block.stride, -(-end // block.stride))
    symbols = np.concatenate(
        [decode_from_checkpoint(block, table, index) for index in checkpoint_indices]
    )
    return symbols[start - checkpoint_indices[0] * block.stride :][: end - start]
