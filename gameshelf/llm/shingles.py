"""Convert texts to sets of word shingles and compute their exact overlap.

Only ASCII letters are lowercased. A text shorter than the shingle width becomes a single shingle,
and a text without words becomes the empty set.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gameshelf.llm.arrays import flag_changes, splitmix64, counts_to_row_indices
from gameshelf.llm.words import Words

_CELLS_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be from 1 to 100"
            )

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (100 * intersection >= self.percent * union) & (intersection > 0)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
        words, text_indices = self._words(texts)
        hashes = words.window_hashes(self.width)[words.window_starts(self.width)]
        is_first = ~pd.Index(hashes + splitmix64(text_indices)).duplicated()
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def row_by_row(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for each pair ``(left[i], right[i])``."""
        shingles, text_indices = self._exact_sets(left, right)
        keys = np.sort(shingles << 32 | text_indices % len(left))
        is_first = flag_changes(keys)
        intersection, union = (
            keys[mask] & 0xFFFFFFFF for mask in (~is_first, is_first)
        )
        return np.bincount(intersection, minlength=len(left)), np.bincount(
            union, minlength=len(left)
        )

    def block_by_block(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union sizes for all left-right pairs, via 0/1 matrix products."""
        shingles, text_indices = self._exact_sets(left, right)
        n_left = len(left)
        n_texts = len(left) + len(right)
        sizes = np.bincount(text_indices, minlength=n_texts)
        shared_shingles = shingles[1:][
            (np.diff(shingles) == 0) & np.diff(text_indices >= n_left)
        ]
        is_shared = np.isin(shingles, shared_shingles)
        columns = np.cumsum(flag_changes(shingles[is_shared])) - 1
        text_indices = text_indices[is_shared]

        intersection = np.zeros((n_left, n_texts - n_left), np.int64)
        batch_size = _CELLS_PER_BATCH // n_texts
        for start in range(0, len(shared_shingles), batch_size):
            batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
            incidence = np.zeros(
                (n_texts, min(batch_size, len(shared_shingles) - start)), np.float32
            )
            incidence[text_indices[batch], columns[batch] - start] = 1
            intersection += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
        return intersection, sizes[:n_left, None] + sizes[n_left:] - intersection

    def _words(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts)).padded(self.width)
        return words, counts_to_row_indices(words.window_counts(self.width))

    def _exact_sets(self, *texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle, text) pairs. Shingles are compared word by word."""
        words, text_indices = self._words(pa.concat_arrays(texts))
        shingles = words.window_classes(self.width)[words.window_starts(self.width)]
        pairs = np.sort(shingles << 32 | text_indices)
        pairs = pairs[flag_changes(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF
