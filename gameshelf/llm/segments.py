"""Pigeonhole filter for the Jaccard similarity join.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Shingles are hash-partitioned into segments, identically for all sets in a size band.
Two similar sets differ in at most H shingles. If their subsets in a segment are not equal, that
segment holds at least one of those differences; if neither is the other minus one shingle, it holds
at least two. A set therefore finds all its matches by probing any H + 1 *units*, where a segment
provides one unit for its subset and a second for its one-deletion neighbourhood.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from gameshelf.llm.arrays import (
    counts_to_bounds,
    splitmix64,
    counts_to_row_indices,
    concat_ranges,
)

# Use more than the required H + 1 segments so that a set can skip empty and frequent ones.
EXTRA_SEGMENT_RATIO = 0.15
EXTRA_SEGMENTS = 2

_FIRST_BAND = 8
_BAND_GROWTH = 1.5


@dataclass(frozen=True)
class Segments:
    """Sets partitioned into segments. A set has one *entry* per size band in which it can match.

    Pairs match in the smaller set's band, so a set needs its own band and possibly the one below.
    """

    # Per entry: set index, required units (H + 1) and segment count. Own-band entries come first.
    sets: np.ndarray
    needs: np.ndarray
    counts: np.ndarray
    # Per segment: a hash of the band, the segment index and the segment's subset.
    subsets: np.ndarray
    # Per shingle of an entry: its hash and its segment index.
    shingles: np.ndarray
    homes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> "Segments":
        limits, segment_counts = _compute_size_bands(percent)
        non_empty = np.flatnonzero(sizes)
        own_bands = np.searchsorted(limits, sizes[non_empty])
        min_bands = np.searchsorted(limits, -(-sizes[non_empty] * percent // 100))
        set_indices = np.concatenate((non_empty, non_empty[min_bands < own_bands]))
        bands = np.concatenate((own_bands, min_bands[min_bands < own_bands]))
        sizes, starts, counts = (
            sizes[set_indices],
            counts_to_bounds(sizes)[set_indices],
            segment_counts[bands],
        )
        max_match_sizes = np.where(
            sizes > limits[bands], limits[bands], sizes * 100 // percent
        )

        shingles = hashes[concat_ranges(starts, sizes)]
        segment_indices = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        segment_indices += np.repeat(counts_to_bounds(counts)[:-1], sizes)
        subsets = splitmix64(concat_ranges(bands << 40, counts))
        np.add.at(subsets, segment_indices, shingles)
        required_units = _max_symmetric_difference(sizes, max_match_sizes, percent) + 1
        return cls(
            set_indices,
            required_units,
            counts,
            subsets.view(np.int64),
            shingles.view(np.int64),
            segment_indices,
        )

    @property
    def neighbours(self) -> np.ndarray:
        """For each shingle, the hash of its segment's subset with that shingle removed."""
        return self.subsets[self.homes] - self.shingles

    @property
    def own_shingles(self) -> np.ndarray:
        """The shingles of each set's own-band entry, ordered by set."""
        n_sets = len(np.unique(self.sets))
        return self.shingles[self.homes < self.counts[:n_sets].sum()]

    @property
    def owners(self) -> np.ndarray:
        """The set index of each segment."""
        return np.repeat(self.sets, self.counts)

    def allocate(self, *costs: np.ndarray) -> np.ndarray:
        """Return the number of units to probe per segment, given the first and second unit costs.

        Each entry selects its H + 1 cheapest units. A second unit always requires the first.
        """
        n_levels = len(costs)
        unit_costs = (
            np.maximum.accumulate(np.stack(costs, axis=1), axis=1)
            .clip(max=2**31)
            .ravel()
        )
        cost_order = np.argsort(
            counts_to_row_indices(self.counts * n_levels) << 32 | unit_costs,
            stable=True,
        )
        selected = cost_order[
            concat_ranges(counts_to_bounds(self.counts * n_levels)[:-1], self.needs)
        ]
        return np.bincount(selected // n_levels, minlength=len(self.subsets))


def _max_symmetric_difference(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    return (size + other_size) * (100 - percent) // (100 + percent)


@cache
def _compute_size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum set size and the segment count of each band."""
    limits = [_FIRST_BAND]
    while limits[-1] < 2**31:
        limits.append(
            max(int(limits[-1] * _BAND_GROWTH), -(-limits[-1] * 100 // percent))
        )
    sizes = np.array(limits)
    required_units = (
        _max_symmetric_difference(sizes, sizes * 100 // percent, percent) + 1
    )
    return (
        sizes,
        (required_units * (1 + EXTRA_SEGMENT_RATIO)).astype(np.int64) + EXTRA_SEGMENTS,
    )
