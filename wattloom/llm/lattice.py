"""Build the lattice of all possible segmentations of a text batch into vocabulary pieces, using a suffix array.

The batch is concatenated and its suffixes are sorted. Two binary searches give the range of suffixes that start with a
piece, and so all its occurrences. Each occurrence is an *edge* from its first byte to the byte after its last. Edges
are sorted by position, so that dynamic programming can be vectorised across all strings in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattloom.llm.support.arrays import (
    binary_array,
    differs_from_previous,
    to_byte_buffers,
    lengths_to_row_indices,
    concat_ranges,
    stable_argsort,
)
from wattloom.llm.support.words import TokenizedTexts

UNKNOWN = -1

# Strings are compared this many bytes at a time, as big-endian integers.
_WORD_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (_WORD_BYTES - count)) for count in range(_WORD_BYTES + 1)],
    np.uint64,
)


class Lattice(NamedTuple):
    """A segmentation graph whose nodes are the byte boundaries of each string and whose edges are piece matches.

    An out-of-vocabulary character has an `UNKNOWN` edge. String i runs from `first_nodes[i]` to `last_nodes[i]`.
    Edges are sorted by their end offset within the string, and then by their end node.
    """

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    step_offsets: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    @property
    def node_count(self) -> int:
        return int(self.last_nodes.max(initial=-1)) + 1

    def steps(self) -> Iterator[slice]:
        """Yield slices of edges with the same end offset within their strings, in ascending (topological) order."""
        return (
            slice(start, end) for start, end in pairwise(self.step_offsets.tolist())
        )


class _Suffixes:
    """The suffixes of concatenated UTF-8 strings, each truncated at the end of its own string."""

    def __init__(self, strings: pa.Array):
        self.data, self.offsets = to_byte_buffers(strings)
        self.lengths = np.diff(self.offsets)
        self.remaining = np.repeat(self.offsets[1:], self.lengths) - np.arange(
            len(self.data)
        )
        # UTF-8 never contains the byte 255, so adding one reserves zero for padding.
        shifted = np.append(self.data + np.uint8(1), np.zeros(_WORD_BYTES, np.uint8))
        self._words = np.ndarray(len(self.data) + 1, ">u8", shifted, strides=1)

    def word(self, suffixes: np.ndarray, offset: int) -> np.ndarray:
        """Return the zero-padded 64-bit word at `offset` in each suffix, which must have at least `offset` bytes."""
        valid_bytes = np.minimum(self.remaining[suffixes] - offset, _WORD_BYTES)
        return self._words[suffixes + offset] & _PREFIX_MASKS[valid_bytes]

    def sorted(self, depth: int) -> np.ndarray:
        """Build the suffix array, sorted by the first `depth` bytes. Each pass sorts only suffixes that still tie."""
        words = self.word(np.arange(len(self.data)), 0)
        order = stable_argsort(words)
        tied = np.arange(len(order))
        is_run_start = differs_from_previous(words[order])
        for offset in range(_WORD_BYTES, depth, _WORD_BYTES):
            needs_sort = ~(is_run_start & np.append(is_run_start[1:], True)) & (
                self.remaining[order[tied]] >= offset
            )
            tied = tied[needs_sort]
            is_run_start = is_run_start[needs_sort]
            words = self.word(order[tied], offset)
            refined = np.lexsort((words, np.cumsum(is_run_start)))
            order[tied] = order[tied][refined]
            is_run_start |= differs_from_previous(words[refined])
        return order

    def first_above(
        self,
        order: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        offset: int,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Binary search each range of `order` for the first index whose word at `offset` exceeds the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_greater = self.word(order[middle], offset) > targets[active]
            high[active[is_greater]] = middle[is_greater]
            low[active[~is_greater]] = middle[~is_greater] + 1
        return low


class PieceMatcher:
    """Finds vocabulary pieces in text. A piece's id is its index in `pieces`; empty pieces never match."""

    def __init__(self, pieces: Sequence[str]):
        self.size = len(pieces)
        self._ids = np.array(
            [piece_id for piece_id, piece in enumerate(pieces) if piece], np.int32
        )
        self._pieces = pa.array([piece for piece in pieces if piece], pa.string())
        self._is_character = np.array([len(piece) == 1 for piece in pieces], bool)
        # Lookup table of byte pairs that can be adjacent within a piece or a multi-byte character.
        can_join = np.zeros((256, 256), bool)
        can_join[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            can_join[left, right] = True
        self._separates = ~can_join.ravel()

    def segments(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts at boundaries that no piece can span. The segments are independent, and most are duplicates."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TokenizedTexts.of(
            binary_array(data, boundaries),
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def lattice(self, strings: pa.Array) -> Lattice:
        text = _Suffixes(strings)
        starts, ends, pieces = self._occurrences(text)

        char_starts = np.flatnonzero((text.data & 0xC0) != 0x80)
        has_piece = np.zeros(len(text.data), bool)
        has_piece[starts[self._is_character[pieces]]] = True
        unknown = np.flatnonzero(~has_piece[char_starts])
        starts = np.append(starts, char_starts[unknown])
        ends = np.append(ends, np.append(char_starts, len(text.data))[unknown + 1])
        pieces = np.append(pieces, np.full(len(unknown), UNKNOWN, np.int32))

        string_idx = lengths_to_row_indices(text.lengths)[starts]
        end_offsets = ends - text.offsets[string_idx]
        order = stable_argsort(end_offsets * (len(text.data) + 1) + ends)
        step_offsets = np.append(
            np.flatnonzero(differs_from_previous(end_offsets[order])), len(order)
        )
        first_nodes = text.offsets[:-1] + np.arange(len(strings))
        starts, ends = ((position + string_idx)[order] for position in (starts, ends))
        return Lattice(
            starts,
            ends,
            pieces[order],
            step_offsets,
            first_nodes,
            first_nodes + text.lengths,
        )

    def _occurrences(
        self, text: _Suffixes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        patterns = _Suffixes(self._pieces)
        max_length = int(patterns.lengths.max(initial=0))
        order = text.sorted(max_length)
        low = np.zeros(len(self._ids), np.int64)
        high = np.full(len(self._ids), len(order))
        for offset in range(0, max_length, _WORD_BYTES):
            active = np.flatnonzero((patterns.lengths > offset) & (low < high))
            min_word = patterns.word(patterns.offsets[active], offset)
            max_word = (
                min_word
                | ~_PREFIX_MASKS[
                    np.minimum(patterns.lengths[active] - offset, _WORD_BYTES)
                ]
            )
            low[active] = text.first_above(
                order, low[active], high[active], offset, min_word - np.uint64(1)
            )
            high[active] = text.first_above(
                order, low[active], high[active], offset, max_word
            )
        counts = high - low
        starts = order[concat_ranges(low, counts)]
        return (
            starts,
            starts + np.repeat(patterns.lengths, counts),
            np.repeat(self._ids, counts),
        )
