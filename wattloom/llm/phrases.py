"""Split texts into phrases by content-defined chunking (winnowing; Schleimer et al., 2003).

In every run of a few dozen consecutive 8-byte grams, the one with the smallest hash (the *minimizer*) starts a phrase.
A *window* of `min_bytes` bytes is split identically wherever it occurs, between the first and last boundaries that
depend only on its own content. Those complete phrases are its *body*, which covers more than half of a long window.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from wattloom.llm.support.arrays import differs_from_previous, hash_slices, mix64

MIN_WINDOW_BYTES = 16

_GRAM_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_GRAM_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that start in the same phrase and have the same body.

    The windows start at byte offsets in `[start, end)`, within the phrase `lead`. Their body is the phrases in
    `[body_start, body_end)`.
    """

    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray
    body_start: np.ndarray
    body_end: np.ndarray


class Phrases:
    """The phrases of concatenated texts of at least `min_bytes` each. Phrase i is `data[cuts[i] : cuts[i + 1]]`."""

    def __init__(self, data: bytes, offsets: np.ndarray, min_bytes: int):
        self.data = data
        self.offsets = offsets
        self.min_bytes = min_bytes
        gram_count = min(min_bytes // 5, _GRAM_BATCH_SIZE)
        self._choice_bytes = gram_count + _GRAM_BYTES - 1
        self.shortest_body = min_bytes - self._choice_bytes - (gram_count - 1)

        # The minimizer changes at `starts`. Ignore any that is selected only by gram runs spanning a text boundary.
        starts, minimizers = _find_minimizers(data, gram_count)
        ends = np.append(starts[1:], len(data))
        row = self.text_at(minimizers)
        in_bounds = np.maximum(starts, offsets[row]) < np.minimum(
            ends, offsets[row + 1] - self._choice_bytes + 1
        )
        self._since, self._chosen = starts, minimizers
        self.cuts = _sorted_unique(minimizers[in_bounds], offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    @cached_property
    def first_phrases(self) -> np.ndarray:
        """The index of each text's first phrase, followed by the total number of phrases."""
        return np.searchsorted(self.cuts, self.offsets)

    @cached_property
    def names(self) -> np.ndarray:
        return hash_slices(self.data, self.cuts[:-1], self.cuts[1:])

    def stretches(self) -> WindowRuns:
        """Return all windows of all texts, grouped into runs."""
        last_offset = self.min_bytes - self._choice_bytes
        limits = self.offsets[1:] - self.min_bytes + 1
        boundaries = _sorted_unique(
            self.cuts, limits, self._since, np.maximum(self._since - last_offset, 0)
        )
        in_bounds = boundaries[:-1] < limits[self.text_at(boundaries[:-1])]
        start = boundaries[:-1][in_bounds]
        end = boundaries[1:][in_bounds]
        body_start, body_end = (
            np.searchsorted(
                self.cuts,
                self._chosen[np.searchsorted(self._since, start + offset, "right") - 1],
            )
            for offset in (0, last_offset)
        )
        return WindowRuns(
            start,
            end,
            np.searchsorted(self.cuts, start, "right") - 1,
            body_start,
            body_end,
        )


def hash_windows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window's hashed grams from prefix sums. `starts` must be ascending.

    Only the bytes covered by the windows are read, in batches that fit in the CPU cache.
    """
    advances = np.minimum(np.diff(starts, prepend=-width), width)
    is_span_start = advances == width
    positions = np.cumsum(advances) - width
    spans = zip(
        starts[is_span_start].tolist(),
        (starts[np.roll(is_span_start, -1)] + width).tolist(),
        strict=True,
    )
    covered = b"".join(data[start:end] for start, end in spans)

    powers = _powers(_HASH_MULTIPLIER, _GRAM_BATCH_SIZE + width)
    inverses = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), _GRAM_BATCH_SIZE)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(covered) - width + 1, _GRAM_BATCH_SIZE):
        gram_hashes = mix64(
            _grams(covered[batch_start : batch_start + _GRAM_BATCH_SIZE + width - 1])
        )
        sums = np.cumsum(
            np.append(np.uint64(0), gram_hashes * powers[: len(gram_hashes)])
        )
        batch = slice(
            *np.searchsorted(positions, [batch_start, batch_start + _GRAM_BATCH_SIZE])
        )
        offsets = positions[batch] - batch_start
        hashes[batch] = mix64(
            (sums[offsets + width - _GRAM_BYTES + 1] - sums[offsets])
            * inverses[offsets]
        )
    return hashes


def _grams(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _find_minimizers(data: bytes, gram_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the minimizer of the next `gram_count` grams changes, and each minimizer's position.

    Ties go to the leftmost gram.
    """
    grams = _grams(data)
    positions = np.arange(_GRAM_BATCH_SIZE + gram_count, dtype=np.uint64)
    run_starts, minimizers = [], []
    for start in range(0, len(grams) - gram_count + 1, _GRAM_BATCH_SIZE):
        minima = grams[start : start + _GRAM_BATCH_SIZE + gram_count - 1] * np.uint64(
            _HASH_MULTIPLIER
        )
        minima &= ~_POSITION_MASK
        minima |= positions[: len(minima)]
        width = 1
        while width < gram_count:
            step = min(width, gram_count - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        changes = np.flatnonzero(differs_from_previous(minima))
        run_starts.append(start + changes)
        minimizers.append(start + (minima[changes] & _POSITION_MASK).astype(np.int64))
    return np.concatenate(run_starts), np.concatenate(minimizers)


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    ordered = np.sort(np.concatenate(arrays))
    return ordered[differs_from_previous(ordered)]
