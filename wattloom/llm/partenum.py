"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share one.

Similar sets have similar sizes, so sizes are bucketed into *bands*, and within a band the Jaccard threshold bounds the
Hamming distance between two matching sets. The domain is hash-partitioned into *parts* and each part into *cells*. A
signature hashes a set's elements in one subset of the cells of one part. There are enough parts that the differing
elements cannot affect every subset of every part.

A few extra parts ensure that matching sets share several signatures. Each set can then drop its most frequent ones,
which come from boilerplate or from empty cells, without missing any match (prefix filtering).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from wattloom.llm.support.arrays import (
    differs_from_previous,
    extend,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_BAND_GROWTH = Fraction(3, 2)
# The number of parts allows for the maximum Hamming distance plus 20%, plus this fixed margin.
_SPARE_DIFFERENCES = 6


class ShingleSets(NamedTuple):
    """The sorted 64-bit elements of each set, concatenated into one flat array."""

    elements: np.ndarray
    sizes: np.ndarray


class Signatures(NamedTuple):
    """Signatures grouped by *entry*, which is a (set, band) pair.

    Entry i belongs to set `owners[i]` and has the next `counts[i]` of the `keys`. Under any global ordering of keys,
    its first `prefixes[i]` keys overlap the prefix of every matching entry.
    """

    keys: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    prefixes: np.ndarray


def build_shingle_sets(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> ShingleSets:
    """Hash each text's distinct `width`-word shingles. A shorter text has one shingle, and an empty text has none."""
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    padded_lengths = np.maximum(word_counts, width)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    shingles = padded
    for step in range(1, width):
        shingles = extend(shingles[:-1], padded[step:])
    shingles = shingles[concat_ranges(starts, sizes)]

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = differs_from_previous(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return ShingleSets(shingles[is_first], row_sums(is_first, sizes))


@dataclass(frozen=True)
class SignatureScheme:
    """A PartEnum scheme with `cells` cells per part and a signature for each subset that excludes `omitted` cells."""

    threshold: Fraction
    cells: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.omitted < self.cells:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and fewer cells omitted than there are"
            )

    @cached_property
    def _largest_sizes(self) -> np.ndarray:
        """The maximum set size per band. Bands are wide enough that matching sets are in the same or adjacent ones."""
        growth = max(_BAND_GROWTH, 1 / self.threshold)
        sizes = [1]
        while sizes[-1] < 1 << 40:
            sizes.append(math.ceil(sizes[-1] * growth))
        return np.array(sizes)

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute the signatures of each set.

        A pair is joined in the band of its larger set, so a set is replicated to the next band if it can match there.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = sets.sizes * denominator // numerator
        first_band, last_band = (
            np.searchsorted(self._largest_sizes, size)
            for size in (sets.sizes, max_match_size)
        )
        non_empty = np.flatnonzero(sets.sizes)
        replicated = np.flatnonzero(last_band > first_band)
        set_idx = np.append(non_empty, replicated)
        bands = np.append(first_band[non_empty], last_band[replicated])

        max_size = self._largest_sizes[bands]
        max_band_distance = self._most_differences(max_size, max_size)
        n_parts = -(
            -(max_band_distance + max_band_distance // 5 + _SPARE_DIFFERENCES)
            // (self.omitted + 1)
        )
        cell_sums = self._cell_contents(sets, set_idx, n_parts)
        subsets = list(combinations(range(self.cells), self.cells - self.omitted))
        part_seeds = mix64(
            (np.repeat((bands + 1) << 40, n_parts) + concat_ranges(0, n_parts)).astype(
                np.uint64
            )
        )
        keys = np.empty((len(cell_sums), len(subsets)), np.uint64)
        for i, subset in enumerate(subsets):
            keys[:, i] = extend(
                part_seeds + np.uint64(i), sum(cell_sums[:, cell] for cell in subset)
            )

        max_distance = self._most_differences(
            sets.sizes[set_idx], np.minimum(max_match_size[set_idx], max_size)
        )
        counts = n_parts * len(subsets)
        return Signatures(
            keys.ravel(),
            set_idx,
            counts,
            counts - self._fewest_shared(n_parts, max_distance) + 1,
        )

    def _most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def _fewest_shared(self, n_parts: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Count the shared signatures in the worst case: differences spread evenly over parts, each in its own cell."""
        subset_size = self.cells - self.omitted
        shared_counts = np.array(
            [
                math.comb(self.cells - changed, subset_size)
                for changed in range(self.omitted + 2)
            ]
        )
        diffs_per_part, remainder = np.divmod(distance, n_parts)
        return (
            remainder * shared_counts[diffs_per_part + 1]
            + (n_parts - remainder) * shared_counts[diffs_per_part]
        )

    def _cell_contents(
        self, sets: ShingleSets, set_idx: np.ndarray, n_parts: np.ndarray
    ) -> np.ndarray:
        """Sum the elements in each cell, returning one row per part of each entry."""
        sizes = sets.sizes[set_idx]
        n_cells = n_parts * self.cells
        elements = sets.elements[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_idx], sizes)
        ]
        cell_idx = (elements >> np.uint64(32)) * np.repeat(
            n_cells.astype(np.uint64), sizes
        ) >> np.uint64(32)
        cell_sums = np.zeros(n_cells.sum(), np.uint64)
        np.add.at(
            cell_sums,
            np.repeat(lengths_to_offsets(n_cells)[:-1], sizes)
            + cell_idx.view(np.int64),
            elements,
        )
        return cell_sums.reshape(-1, self.cells)
