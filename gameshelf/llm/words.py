"""Tokenize a chunk of texts into integer word ids and compute sliding windows over them.

Words are delimited by ASCII whitespace: the space character and U+0009 to U+000D.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim

from gameshelf.llm.arrays import (
    counts_to_bounds,
    flag_changes,
    dense_ranks,
    hash_strings,
    splitmix64,
    concat_ranges,
    to_numpy,
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for texts that have none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    content = np.frombuffer(text, np.uint8)
    is_whitespace = (content == 32) | ((content >= 9) & (content <= 13))
    return np.append(
        np.flatnonzero(flag_changes(is_whitespace) & ~is_whitespace), len(text)
    )


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts, encoded as ``ids`` into a local ``vocabulary``."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = split_words(texts)
        encoded = word_lists.flatten().cast(pa.string()).dictionary_encode()
        counts = to_numpy(pc.list_value_length(word_lists)).astype(np.int64)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, counts)

    @cached_property
    def bounds(self) -> np.ndarray:
        return counts_to_bounds(self.counts)

    def padded(self, width: int) -> "Words":
        """Pad each non-empty text to at least ``width`` words with a token no text can contain."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.bounds[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays([self.vocabulary, pa.array([" "])])
        return Words(ids, vocabulary, self.counts + pad_counts)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of windows that don't cross a text boundary."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words at each position. Hashes are stable across chunks."""
        hashes = hash_strings(self.vocabulary)[self.ids]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = splitmix64(hashes[:-step] * np.uint64(3) + hashes[step:])
            current_width += step
        return hashes

    def window_classes(self, width: int) -> np.ndarray:
        """Return an equivalence class id for the window of ``width`` words at each position.

        Each round packs as many ranks of short windows as fit into one integer, then sorts those
        keys to rank longer windows (Karp, Miller and Rosenberg, 1972). No hashing is involved, so
        two ids are equal if and only if their windows are.
        """
        ranks = self.ids.astype(np.int64)
        current_width = 1
        while current_width < width:
            bits = int(ranks.max(initial=1)).bit_length()
            next_width = min(width, current_width * (63 // bits))
            num_windows = max(len(self.ids) - next_width + 1, 0)
            keys = np.zeros(num_windows, np.int64)
            for offset in (
                *range(0, next_width - current_width, current_width),
                next_width - current_width,
            ):
                keys = keys << bits | ranks[offset : offset + num_windows]
            ranks = dense_ranks(keys)
            current_width = next_width
        return ranks

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Decode each word range ``[start, end)`` to space-separated text, as bytes."""
        content, offsets = self._spelled
        byte_ranges = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        return pa.array([content[start:end] for start, end in byte_ranges], pa.binary())

    @cached_property
    def _spelled(self) -> tuple[bytes, np.ndarray]:
        decoded = self.vocabulary.cast(pa.binary()).take(self.ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(decoded)], decoded), b" "
        )
        return joined[0].as_py(), counts_to_bounds(
            to_numpy(pc.binary_length(decoded)) + 1
        )
