"""Exact n-gram matching with a rolling hash. Matches do not depend on the surrounding text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wattloom.llm.support.arrays import lengths_to_offsets, concat_ranges
from wattloom.llm.support.batches import slice_by_size

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_HITS_PER_STEP = 1 << 18


class RunIndex:
    """An index of n-grams, where n-gram i is the `widths[i]` entries of `term_hashes` starting at `starts[i]`.

    Requires at least one n-gram, and none may be empty.
    """

    def __init__(self, term_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray):
        self._shortest = int(widths.min())
        self._may_open = np.zeros(1 << _FILTER_BITS, bool)
        self._may_open[
            _filter_slots(_window_hashes(term_hashes, self._shortest)[starts])
        ] = True
        self._by_width = {}
        for width in np.unique(widths).tolist():
            ngram_ids = np.flatnonzero(widths == width)
            hashes = _window_hashes(term_hashes, width)[starts[ngram_ids]]
            order = np.argsort(hashes, kind="stable")
            self._by_width[width] = hashes[order], ngram_ids[order]

    def find(
        self, term_hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, position within the text and n-gram index of every match, in bounded batches."""
        offsets = lengths_to_offsets(counts)
        hashes = _window_hashes(term_hashes, self._shortest)
        starts = np.flatnonzero(self._may_open[_filter_slots(hashes)])
        hashes = hashes[starts]
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        hashed_width = self._shortest
        for width, (ngram_hashes, ngram_ids) in self._by_width.items():
            in_bounds = starts + width <= offsets[text_ids + 1]
            starts = starts[in_bounds]
            hashes = hashes[in_bounds]
            text_ids = text_ids[in_bounds]
            for step in range(hashed_width, width):
                hashes = hashes * _HASH_BASE + term_hashes[starts + step]
            hashed_width = width
            lower_bounds = np.searchsorted(ngram_hashes, hashes)
            hits = np.flatnonzero(
                ngram_hashes.take(lower_bounds, mode="clip") == hashes
            )
            match_counts = (
                np.searchsorted(ngram_hashes, hashes[hits], "right")
                - lower_bounds[hits]
            )
            for span in slice_by_size(match_counts, _HITS_PER_STEP):
                matches = np.repeat(hits[span], match_counts[span])
                yield text_ids[matches], starts[matches] - offsets[
                    text_ids[matches]
                ], ngram_ids[
                    concat_ranges(lower_bounds[hits[span]], match_counts[span])
                ]


def _window_hashes(term_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = term_hashes[: max(len(term_hashes) - width + 1, 0)].copy()
    for step in range(1, width):
        hashes *= _HASH_BASE
        hashes += term_hashes[step : step + len(hashes)]
    return hashes


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
