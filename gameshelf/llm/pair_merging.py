"""Byte pair encoding (BPE) per piece: merge the lowest-ranked adjacent pair until none remains."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gameshelf.llm.arrays import (
    counts_to_bounds,
    flag_changes,
    from_blobs,
    counts_to_row_indices,
    to_numpy,
)

MAX_LOCKSTEP_BYTES = 96

_NO_MERGE = np.iinfo(np.int32).max


class PairMerger:
    """BPE encoder. ``ranks`` maps each token to its id, which is also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array(list(ranks.values()))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # get_indexer returns -1 for unknown pairs, which selects the trailing sentinel.
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each binary piece. Pieces must be non-empty."""
        vocab_indices = pc.index_in(pieces, self._tokens)
        is_token = to_numpy(vocab_indices.is_valid())
        is_long = to_numpy(pc.binary_length(pieces)) > MAX_LOCKSTEP_BYTES
        short_indices = np.flatnonzero(~is_token & ~is_long)

        parts = [
            (
                np.flatnonzero(is_token),
                self._token_ids[to_numpy(vocab_indices)[is_token]],
            )
        ]
        parts += [
            (short_indices[indices], ids)
            for indices, ids in self._in_lockstep(pieces.take(short_indices))
        ]
        for index in np.flatnonzero(~is_token & is_long):
            ids = self._by_heap(pieces[index].as_py())
            parts.append((np.full(len(ids), index), np.array(ids)))

        piece_indices, ids = map(np.concatenate, zip(*parts))
        bounds = counts_to_bounds(
            np.bincount(piece_indices, minlength=len(pieces))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            bounds, ids[np.argsort(piece_indices, stable=True)].astype("u4")
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _in_lockstep(self, pieces: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per piece per iteration. Return batches of (piece indices, token ids)."""
        content, bounds = from_blobs(pieces)
        ids = self._byte_ids[content]
        piece_indices = counts_to_row_indices(np.diff(bounds))
        merges = np.full(len(ids), _NO_MERGE)
        stale = np.arange(len(ids))
        finished = []
        while len(ids):
            is_piece_start = flag_changes(piece_indices)
            stale = stale[~np.roll(is_piece_start, -1)[stale]]
            merges[stale] = self._merge_of(ids[stale], ids[stale + 1])

            starts = np.flatnonzero(is_piece_start)
            best = np.minimum.reduceat(merges << 32 | np.arange(len(ids)), starts)
            can_merge = best >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append((piece_indices[~is_active], ids[~is_active]))

            merge_pos = best[can_merge] & 0xFFFFFFFF
            ids[merge_pos], merges[merge_pos], is_active[merge_pos + 1] = (
                merges[merge_pos],
                _NO_MERGE,
                False,
            )
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            piece_indices = piece_indices[remaining]
            merges = merges[remaining]
            merge_pos = np.searchsorted(remaining, merge_pos)
            stale = np.concatenate((merge_pos - 1, merge_pos))
        return finished

    def _by_heap(self, piece: bytes) -> list[int]:
        """Apply the same merges as ``_in_lockstep`` to one long piece in O(n log n) time."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
