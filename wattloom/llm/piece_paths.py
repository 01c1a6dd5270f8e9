"""Select a segmentation from a lattice of pieces by relaxing its edges in order of position."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from wattloom.llm.lattice import UNKNOWN, Lattice
from wattloom.llm.support.arrays import distinct, lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0


class UnigramSegmenter:
    """Finds the highest-scoring (Viterbi) path for a unigram model. Ties go to the longer last piece."""

    def __init__(self, pieces: Sequence[str], scores: np.ndarray):
        min_score = min(
            score for piece, score in zip(pieces, scores, strict=True) if piece
        )
        self._scores = np.append(scores, min_score - _UNKNOWN_PENALTY)

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return each node's backpointer: the last edge of the selected path to that node."""
        best_scores = np.full(lattice.node_count, -np.inf)
        best_scores[lattice.first_nodes] = 0
        best_starts = np.arange(lattice.node_count)
        last_edge = np.full(lattice.node_count, -1)
        for step in lattice.steps():
            starts = lattice.starts[step]
            ends = lattice.ends[step]
            candidate_scores = best_scores[starts] + self._scores[lattice.pieces[step]]
            np.maximum.at(best_scores, ends, candidate_scores)
            is_best = candidate_scores == best_scores[ends]
            np.minimum.at(best_starts, ends[is_best], starts[is_best])
            best_edges = np.flatnonzero(starts == best_starts[ends])
            last_edge[ends[best_edges]] = step.start + best_edges
        return last_edge


class BpeSegmenter:
    """Finds the path produced by byte-pair encoding (BPE), which cannot be expressed as a sum of scores.

    BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first. A sequence of pieces
    is a valid BPE output if and only if each adjacent pair is *compatible*: encoding it alone gives the same pair. So
    exactly one edge into each node is compatible with the last piece selected at that edge's start node.
    """

    def __init__(self, pieces: Sequence[str], scores: np.ndarray):
        self._size = len(pieces) + 1
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        if any(character not in ids for piece in ids for character in piece):
            raise ValueError("every character of a piece must be a piece too")
        ranks = dict(zip(pieces, distinct(-scores)[1].tolist(), strict=True))
        merges = sorted(
            (self._pair(ids[piece[:split]], ids[piece[split:]]), ranks[piece])
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._merge_pairs, self._merge_ranks = np.array(
            [*merges, (self._size**2, _NO_MERGE)]
        ).T.copy()

        # The last entry is a sentinel for unknown characters, which never merge.
        sentinel = [(UNKNOWN, UNKNOWN, _NO_MERGE)]
        histories = [
            _history(piece, ids, ranks) if piece else sentinel
            for piece in [*pieces, ""]
        ]
        self._history_start = lengths_to_offsets(
            [len(history) for history in histories]
        )[:-1]
        stages = np.array(
            [stage for history in histories for stage in history], np.int32
        )
        self._leftmost, self._rightmost, self._next_rank = stages.T.copy()
        self._can_form = np.array(
            [history[-1][0] in (i, UNKNOWN) for i, history in enumerate(histories)]
        )

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return each node's backpointer: the last edge of the selected path to that node."""
        last_piece = np.full(lattice.node_count, UNKNOWN)
        last_edge = np.full(lattice.node_count, -1)
        # Cache single-pair checks: late steps in a very long string have few edges, and the same pairs recur.
        is_compatible = cache(lambda pair: self._fit(np.array([pair]))[0])
        for step in lattice.steps():
            pieces = lattice.pieces[step]
            pairs = self._pair(last_piece[lattice.starts[step]], pieces)
            if len(pairs) < 64:
                compatible_edges = np.flatnonzero(
                    [is_compatible(pair) for pair in pairs.tolist()]
                )
            else:
                pairs, pair_idx = distinct(pairs)
                compatible_edges = np.flatnonzero(self._fit(pairs)[pair_idx])
            ends = lattice.ends[step][compatible_edges]
            last_piece[ends], last_edge[ends] = (
                pieces[compatible_edges],
                step.start + compatible_edges,
            )
        return last_edge

    def _pair[T: (int, np.ndarray)](self, left: T, right: T) -> T:
        return (left + 1) * self._size + (right + 1)

    def _fit(self, pairs: np.ndarray) -> np.ndarray:
        """Check compatibility by replaying both pieces' merges: no merge across their boundary may take priority."""
        left, right = (piece - 1 for piece in np.divmod(pairs, self._size))
        is_compatible = self._can_form[right]
        active = np.arange(len(pairs))
        left = self._history_start[left]
        right = self._history_start[right]
        while len(active):
            boundary_pair = self._pair(
                self._rightmost[left].astype(np.int64), self._leftmost[right]
            )
            merge_idx = np.searchsorted(self._merge_pairs, boundary_pair)
            boundary_rank = np.where(
                self._merge_pairs[merge_idx] == boundary_pair,
                self._merge_ranks[merge_idx],
                _NO_MERGE,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            crosses = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[active[crosses]] = False
            pending = ~crosses & (np.minimum(left_rank, right_rank) < _NO_MERGE)
            left_first = left_rank <= right_rank
            active = active[pending]
            left = (left + left_first)[pending]
            right = (right + ~left_first)[pending]
        return is_compatible


def _history(
    piece: str, ids: dict[str, int], ranks: dict[str, int]
) -> list[tuple[int, int, int]]:
    """Encode a piece in isolation and return (leftmost id, rightmost id, next merge rank) for each stage."""
    symbols, stages = list(piece), []
    while True:
        candidates = (
            (ranks.get(left + right, _NO_MERGE), i)
            for i, (left, right) in enumerate(pairwise(symbols))
        )
        rank, i = min(candidates, default=(_NO_MERGE, 0))
        stages.append((ids[symbols[0]], ids[symbols[-1]], rank))
        if rank == _NO_MERGE:
            return stages
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def backtrack(lattice: Lattice, last_edge: np.ndarray) -> np.ndarray:
    """Follow the backpointers and return the edges of each string's selected path, in text order."""
    on_path = np.zeros(lattice.node_count, bool)
    nodes = lattice.last_nodes
    while len(nodes := nodes[last_edge[nodes] >= 0]):
        on_path[nodes] = True
        nodes = lattice.starts[last_edge[nodes]]
    return last_edge[on_path]
