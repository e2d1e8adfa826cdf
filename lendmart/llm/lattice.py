"""Find a path through a subword lattice by relaxing its edges from left to right.

For every position, both the BPE and unigram models compute the last piece of the best segmentation of that prefix. The
path is recovered by backtracking from the end. ``GAP`` represents a single out-of-vocabulary symbol, which may precede
or follow any piece.
"""

import math
from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from lendmart.llm.arrays import run_offsets
from lendmart.llm.suffix_array import LatticeEdges

GAP = -1

_PAIR_CACHE_SIZE = 2**19


class _MemoCache(dict):
    """A dict that memoizes a single-argument function. A dict lookup is faster than calling a cached function."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: int):
        return self.setdefault(key, self._function(key))


class _MergeState(NamedTuple):
    """One state in a piece's BPE merge sequence: its first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class MergeRelaxation:
    """Computes the BPE segmentation, which is not necessarily the highest-scoring one.

    A sequence of pieces is a BPE output if and only if running BPE on each adjacent pair in isolation reproduces that
    pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). So exactly one of the edges ending at a
    position is compatible with its preceding piece.
    """

    def __init__(self, piece_ids: Mapping[str, int], scores: Mapping[str, float]):
        self._texts = {piece_id: piece for piece, piece_id in piece_ids.items()}
        self._scores = scores
        self._stages = cache(self._stages_of)
        self._may_follow = _MemoCache(
            lambda piece_id: _MemoCache(partial(self._stay_apart, piece_id))
        )

    def last_edges(self, edges: LatticeEdges) -> list[int]:
        """Return the backpointer (index of the chosen incoming edge) for each position."""
        if sum(map(len, self._may_follow.values())) > _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        starts = memoryview(edges.starts)
        pieces = memoryview(edges.pieces)
        can_follow = self._may_follow
        backpointers = [-1]
        can_start_at = [can_follow[GAP]]
        for edge in memoryview(run_offsets(edges.ends)[:-1]):
            while not can_start_at[starts[edge]][pieces[edge]]:
                edge += 1
            backpointers.append(edge)
            can_start_at.append(can_follow[pieces[edge]])
        return backpointers

    def _stages_of(self, piece_id: int) -> list[_MergeState] | None:
        """Return the merge states that build a piece from its symbols, or None if BPE cannot produce it."""
        symbols, states = list(self._texts[piece_id]), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            states.append(
                _MergeState(
                    symbols[0],
                    symbols[-1],
                    best_score := max(scores, default=-math.inf),
                )
            )
            if best_score == -math.inf:
                return states if len(symbols) == 1 else None
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left_piece: int, right_piece: int) -> bool:
        """Return whether both pieces form before any merge crosses their boundary. Ties go to the leftmost merge."""
        if right_piece != GAP and self._stages(right_piece) is None:
            return False
        if GAP in (left_piece, right_piece):
            return True
        left_states = iter(self._stages(left_piece))
        right_states = iter(self._stages(right_piece))
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_score = self._scores.get(left.last + right.first, -math.inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score == right.next_score == -math.inf:
                return True
            if left.next_score >= right.next_score:
                left = next(left_states)
            else:
                right = next(right_states)


class ScoreRelaxation:
    """Computes the highest-scoring (Viterbi) segmentation for a unigram model. Ties go to the longer last piece."""

    _GAP_PENALTY = 10.0

    def __init__(self, piece_ids: Mapping[str, int], scores: Mapping[str, float]):
        self._scores = {piece_ids[piece]: score for piece, score in scores.items()}
        self._scores[GAP] = min(scores.values()) - self._GAP_PENALTY

    def last_edges(self, edges: LatticeEdges) -> list[int]:
        """Return the backpointer (index of the chosen incoming edge) for each position."""
        starts = edges.starts.tolist()
        scores = [self._scores[piece] for piece in edges.pieces.tolist()]
        offsets = run_offsets(edges.ends).tolist()
        # If no edge spans a position, every path goes through it. Resetting the running score there keeps
        # floating-point rounding independent of batching.
        min_remaining_start = [
            *np.minimum.accumulate(edges.starts[::-1])[::-1].tolist(),
            0,
        ]
        backpointers, path_scores = [-1], [0.0]
        for position, (first, end) in enumerate(zip(offsets, offsets[1:]), start=1):
            candidate_scores = [
                path_scores[starts[edge]] + scores[edge] for edge in range(first, end)
            ]
            backpointers.append(
                first + candidate_scores.index(best_score := max(candidate_scores))
            )
            path_scores.append(
                best_score if min_remaining_start[end] < position else 0.0
            )
        return backpointers


def backtrack_path(edges: LatticeEdges, backpointers: list[int]) -> np.ndarray:
    """Follow the backpointers and return the path's edge indices in left-to-right order."""
    starts = memoryview(edges.starts)
    path = []
    position = len(backpointers) - 1
    while position:
        path.append(backpointers[position])
        position = starts[path[-1]]
    return np.array(path[::-1], dtype=np.int64)
