"""Cache token ids by word so that each worker encodes a word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gameshelf.llm.arrays import hash_strings, to_numpy

ID_LIST_TYPE = pa.list_(pa.uint32())
MAX_CACHE_BYTES = 96 << 20


class PieceCache:
    """Array-backed cache that uses a fifth of the memory of a dict. Cleared when full."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each binary piece. ``pieces`` must be distinct."""
        if (
            self._pieces.nbytes + self._ids.nbytes + 12 * len(self._rows)
            > self._max_bytes
        ):
            self._clear()
        hashes = hash_strings(pieces)
        order = np.argsort(hashes)
        hashes, pieces = hashes[order], pieces.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]
        is_miss = ~to_numpy(pc.equal(self._pieces.take(rows), pieces))
        if is_miss.any():
            new_pieces = pieces.filter(is_miss)
            rows[is_miss] = len(self._pieces) + np.arange(len(new_pieces))
            self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._rows = np.insert(self._rows, positions[is_miss], rows[is_miss])
        rows_in_input_order = np.empty_like(rows)
        rows_in_input_order[order] = rows
        return self._ids.take(rows_in_input_order)

    def _clear(self) -> None:
        # Sentinel: a null piece with the maximum hash keeps lookups in bounds and never matches.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._pieces = pa.nulls(1, pa.binary())
        self._ids = pa.array([[]], ID_LIST_TYPE)
