"""Plan a bin packing using only a histogram of item lengths.

Items of equal length are interchangeable, as are bins with identical contents, so each step places
a whole batch. Runtime and plan size depend on the bin capacity rather than the number of items,
and the resulting bins match those from placing items one at a time.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Items of one ``length``, from ``first_rank`` on, placed ``per_bin`` in consecutive bins."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    first_offset: int
    dominant: bool


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` items per length by dominance reduction, then best-fit decreasing.

    Each length opens or splits a few runs of identical bins, and every batch except the last of
    its length at least halves a bin's free space. This gives O(capacity log capacity) placements.
    """
    planner = _BinPlanner(counts, capacity)
    while planner.fix_dominant_sets():
        pass
    planner.best_fit_decreasing()
    return planner.placements


def find_dominant_set(
    length: int, counts: np.ndarray, capacity: int
) -> tuple[int, ...]:
    """Return the item lengths of a dominant set containing ``length``, or ``()`` if none is found.

    A dominant set forms a bin in some optimal packing. This applies the tests from Martello and
    Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem" (1990), to sets of up
    to three items. A set dominates if, in any other bin containing the given item, the remaining
    items can be partitioned into groups that each fit in place of one of the set's other items.
    """
    free_space = capacity - length
    other_counts = counts[: free_space + 1].copy()
    if length <= free_space:
        other_counts[length] -= 1
    sizes = np.flatnonzero(other_counts)
    if not len(sizes):
        return (length,)
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(other_counts[sizes[:3]], 3))[:3]
    max_extra_items = int((np.cumsum(smallest) <= free_space).sum())
    if max_extra_items == 1 or largest == free_space:
        return (length, largest)
    if max_extra_items > 2:
        return ()

    # At most two more items fit. Three of each size are enough to find all feasible pairs.
    items = np.repeat(sizes, np.minimum(other_counts[sizes], 3))
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= largest:
        return (length, largest)
    if (second_index := pair_indices[-1]) >= 0:
        longer_items = items[items > items[second_index]][:2]
        if len(longer_items) < 2 or longer_items.sum() > free_space:
            return (length, largest, int(items[second_index]))
    return ()


class _BinPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._totals = counts
        self._bins = 0
        self._left = np.zeros(capacity + 1, np.int64)
        self._left[list(counts)] = list(counts.values())

    def fix_dominant_sets(self) -> bool:
        """Assign each dominant set its own bin, longest items first. Return whether any was found.

        A set stays dominant as items are removed, so it is repeated as many times as the remaining
        items allow.
        """
        bins_before = self._bins
        for length in self._lengths_left():
            while self._left[length] and (
                dominant_set := find_dominant_set(length, self._left, self._capacity)
            ):
                size_counts = Counter(sorted(dominant_set, reverse=True))
                num_bins = min(
                    int(self._left[size]) // per_bin
                    for size, per_bin in size_counts.items()
                )
                first_bin, offset = self._open(num_bins), 0
                for size, per_bin in size_counts.items():
                    self._place(
                        size, first_bin, num_bins, per_bin, offset, dominant=True
                    )
                    offset += size * per_bin
        return self._bins > bins_before

    def best_fit_decreasing(self) -> None:
        """Place each item, longest first, in the fullest bin with enough free space."""
        bin_runs: list[tuple[int, int, int]] = []
        for length in self._lengths_left():
            while remaining := int(self._left[length]):
                if (best_fit_index := bisect_left(bin_runs, (length,))) < len(bin_runs):
                    free_space, first_bin, num_bins = bin_runs.pop(best_fit_index)
                else:
                    free_space = self._capacity
                    num_bins = -(-remaining // (self._capacity // length))
                    first_bin = self._open(num_bins)
                # The selected bin remains the best fit until no more items of this length fit.
                per_bin = min(free_space // length, remaining)
                used_bins = min(num_bins, remaining // per_bin)
                self._place(
                    length,
                    first_bin,
                    used_bins,
                    per_bin,
                    self._capacity - free_space,
                    dominant=False,
                )
                insort(bin_runs, (free_space - per_bin * length, first_bin, used_bins))
                if used_bins < num_bins:
                    insort(
                        bin_runs,
                        (free_space, first_bin + used_bins, num_bins - used_bins),
                    )

    def _lengths_left(self) -> list[int]:
        return np.flatnonzero(self._left)[::-1].tolist()

    def _open(self, num_bins: int) -> int:
        self._bins += num_bins
        return self._bins - num_bins

    def _place(
        self,
        length: int,
        first_bin: int,
        num_bins: int,
        per_bin: int,
        offset: int,
        dominant: bool,
    ) -> None:
        rank = self._totals[length] - int(self._left[length])
        self.placements.append(
            Placement(length, rank, first_bin, num_bins, per_bin, offset, dominant)
        )
        self._left[length] -= num_bins * per_bin
