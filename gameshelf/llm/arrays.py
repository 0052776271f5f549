"""Helpers for ragged arrays, stored as flat NumPy values plus row offsets (``bounds``)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    return np.diff(counts_to_bounds(values)[bounds])


def group_min(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the group minimum for each integer. Group ids must be small and non-negative."""
    minimums = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def flag_changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    flags = np.zeros(len(columns[0]), bool)
    flags[:1] = True
    for column in columns:
        flags[1:] |= column[1:] != column[:-1]
    return flags


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row in ascending order."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(flag_changes(*(column[order] for column in columns))) - 1
    return ranks


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array to NumPy, filling nulls with zero."""
    return values.fill_null(pa.scalar(0).cast(values.type)).to_numpy(
        zero_copy_only=False
    )


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row of ``values`` as an Arrow binary value."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(blobs: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string Arrow array into flat values and row offsets."""
    bounds = counts_to_bounds(to_numpy(pc.binary_length(blobs)))
    if not bounds[-1]:
        return np.empty(0, dtype), bounds
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = blobs.buffers()
    start_offset = np.frombuffer(offsets, np.int64, 1, 8 * blobs.offset)[0]
    values = np.frombuffer(data.slice(start_offset, bounds[-1]), dtype)
    return values, bounds // values.itemsize


def hash_slices(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each row of bytes."""
    lengths = np.diff(bounds)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        return splitmix64(
            (uint64_windows[starts] << excess_bits)
            + remaining.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_blocks(bounds[:-1], lengths)
    long_rows = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes, rows, hash_blocks(bounds[rows] + offsets, lengths[rows] - offsets)
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value."""
    return hash_slices(*from_blobs(strings))
