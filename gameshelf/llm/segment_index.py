"""A per-batch view of the inverted index of segment subsets and their one-deletion neighbours."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gameshelf.llm.arrays import counts_to_bounds, sums, to_numpy
from gameshelf.llm.segments import Segments
from gameshelf.llm.shingles import SimilarityConfig
from gameshelf.llm.tallies import Tally
from gameshelf.llm.tasks import Columns

SCREENED_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, crowd BIGINT, centrality BIGINT, text STRING"
)
ALLOCATED_SCHEMA = (
    "doc_id BIGINT, text STRING, pivot BIGINT, aloof BOOLEAN,"
    " lists ARRAY<BIGINT>, probes ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class SegmentIndex:
    """Builds the index entries for a batch of texts and selects probes by posting list length.

    A signature has two posting lists: the sets that have it as a subset and, keyed by its bitwise
    complement, those that have it as a neighbour. ``with_neighbours`` also counts single shingles.
    """

    similarity: SimilarityConfig
    with_neighbours: bool

    def count(self, batch: pa.RecordBatch) -> Tally:
        return self._tally(batch, self._segments(batch)[1])

    def screen(
        self, batch: pa.RecordBatch, lookup_totals: Callable[[Tally], Tally]
    ) -> Columns:
        """Compute each set's ``crowd``: the maximum posting list length among its cheapest probes.

        ``centrality`` is the mean length of all the set's posting lists, scaled by 100.
        """
        sizes, segments = self._segments(batch)
        set_indices = segments.owners
        posting_lengths = (
            lookup_totals(self._tally(batch, segments)).of(segments.subsets).subsets
        )
        max_lengths = np.zeros(len(batch), np.int64)
        np.maximum.at(
            max_lengths,
            set_indices,
            posting_lengths * segments.allocate(posting_lengths),
        )
        list_counts = np.bincount(set_indices, minlength=len(batch)).clip(min=1)
        is_pruned = (max_lengths <= 1) | to_numpy(batch["doc_id"].is_null())
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "crowd": max_lengths,
            "centrality": (
                100
                * np.bincount(set_indices, posting_lengths, len(batch))
                / list_counts
            ).astype(np.int64),
            "text": batch["text"].take(pa.array(np.arange(len(batch)), mask=is_pruned)),
        }

    def allocate(
        self, batch: pa.RecordBatch, lookup_totals: Callable[[Tally], Tally]
    ) -> Columns:
        """Select each set's probes by the number of candidates they would generate."""
        sizes, segments = self._segments(batch)
        totals = lookup_totals(self._tally(batch, segments))
        subset_totals = totals.of(segments.subsets)
        neighbour_totals = totals.of(segments.neighbours)
        has_match = neighbour_totals.subsets > 0
        neighbour_totals = neighbour_totals.take(has_match)
        segment_indices = segments.homes[has_match]
        neighbourhood_costs = subset_totals.neighbours.copy()
        np.add.at(neighbourhood_costs, segment_indices, neighbour_totals.subsets)
        units = segments.allocate(subset_totals.subsets - 1, neighbourhood_costs)
        set_indices = segments.owners

        posting_keys = _collect_per_set(
            len(batch),
            (
                set_indices,
                subset_totals.signatures,
                subset_totals.subsets + subset_totals.neighbours > 1,
            ),
            (set_indices[segment_indices], ~neighbour_totals.signatures, slice(None)),
        )
        probes = _collect_per_set(
            len(batch),
            (
                set_indices,
                subset_totals.signatures,
                (units > 0) & (subset_totals.subsets > 1),
            ),
            (
                set_indices,
                ~subset_totals.signatures,
                (units > 1) & (subset_totals.neighbours > 0),
            ),
            (
                set_indices[segment_indices],
                neighbour_totals.signatures,
                units[segment_indices] > 1,
            ),
        )
        pivots = (
            subset_totals._replace(signatures=set_indices)
            .take(units > 0)
            .summed()
            .leaders
        )
        columns = {name: batch[name] for name in ("doc_id", "text")}
        columns |= {"pivot": pa.array(pivots), "lists": posting_keys, "probes": probes}
        unshared_counts = sums(
            totals.of(segments.own_shingles).subsets == 1, counts_to_bounds(sizes)
        )
        columns["aloof"] = pa.array(
            ~self.similarity.links(sizes - unshared_counts, sizes + unshared_counts)
        )
        has_candidates = to_numpy(probes.value_lengths()) > 0
        return {name: column.filter(has_candidates) for name, column in columns.items()}

    def _segments(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Segments]:
        hashes, sizes = self.similarity.hashed_sets(batch["text"])
        return sizes, Segments.of(hashes, sizes, self.similarity.percent)

    def _tally(self, batch: pa.RecordBatch, segments: Segments) -> Tally:
        shingles = neighbours = segments.subsets[:0]
        if self.with_neighbours:
            shingles = segments.own_shingles
            neighbours = segments.neighbours
        signatures = np.concatenate((segments.subsets, shingles, neighbours))
        set_indices = segments.owners
        padding = np.zeros(len(shingles) + len(neighbours), np.int64)
        is_subset = (
            np.arange(len(signatures)) < len(set_indices) + len(shingles)
        ).astype(np.int64)
        return Tally(
            signatures,
            is_subset,
            1 - is_subset,
            np.append(to_numpy(batch["centrality"])[set_indices], padding),
            np.append(
                to_numpy(batch["doc_id"])[set_indices] * self.with_neighbours, padding
            ),
        ).summed()


def _collect_per_set(
    n_sets: int, *parts: tuple[np.ndarray, np.ndarray, np.ndarray | slice]
) -> pa.Array:
    """Collect the selected values of (set indices, values, selector) tuples into a list per set."""
    set_indices = np.concatenate([indices[selector] for indices, _, selector in parts])
    values = np.concatenate([signatures[selector] for _, signatures, selector in parts])
    bounds = counts_to_bounds(np.bincount(set_indices, minlength=n_sets)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        bounds, values[np.argsort(set_indices, stable=True)]
    )
