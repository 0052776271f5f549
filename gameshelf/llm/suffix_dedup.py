"""Deduplicate long passages with sparse suffix arrays, keeping the first occurrence.

A full suffix array finds all duplicates (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022), but sorts one suffix per word. This module keeps only suffixes that start at
a minimiser, about one in 23. Every sufficiently long duplicate contains such a suffix at the same
offset in all its occurrences, so no match is missed. Suffixes with a common prefix are shuffled to
the same task.

Duplicates are found by sorting suffixes, comparing adjacent ones, and extending matches in both
directions. This runs first within each chunk of texts, to avoid shuffling fully matched suffixes,
and then across the corpus. Comparisons stop at ``min_words`` words, since a longer match is a chain
of matches of that length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameshelf.llm.arrays import dense_ranks, group_min
from gameshelf.llm.spans import merge_spans, remove_spans
from gameshelf.llm.stretches import batch_to_columns, find_repeated_spans, unpack_words
from gameshelf.llm.tasks import Columns
from gameshelf.llm.words import Words


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    report: bool = True,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id`` and then by position, so duplicates within a document are
    removed too. Returns all rows and columns of ``docs`` with the deduplicated ``text``. If
    ``report`` is true, adds ``n_words``, ``n_removed`` and the ``removed`` spans. ``bucket_limit``
    only affects task size.

    Null, empty and short texts are unchanged. Identical rows count as one document; different texts
    with the same ``doc_id`` are ordered by hash. Rows with a null ``doc_id`` are excluded from
    matching. Output columns overwrite existing columns of the same name, and ``n_chars`` is
    recomputed if present. Empty input gives empty output. Texts are never split, so a worker needs
    enough memory for tens of times the size of a text.
    """
    spans = find_repeated_spans(
        docs, min_words, _flag_local_duplicates, _find_matching_spans, bucket_limit
    )
    return remove_spans(docs, spans, report)


def _flag_local_duplicates(
    suffixes: pa.RecordBatch, words: Words, min_words: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flag suffixes whose surrounding windows are all duplicates within the current chunk."""
    candidates = _flag_shared_prefixes(suffixes)
    origins = suffixes["from"].to_numpy()
    match_indices, _ = _extend_matches(
        suffixes.take(candidates), words.ids, origins[candidates], min_words
    )
    window_counts = suffixes["to"].to_numpy() - origins - min_words + 1
    return (
        suffixes,
        np.bincount(candidates[match_indices], minlength=len(suffixes))
        == window_counts,
    )


def _find_matching_spans(suffixes: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Yield the duplicate spans among suffixes from across the corpus."""
    suffixes = suffixes.take(_flag_shared_prefixes(suffixes))
    words = unpack_words(suffixes)
    match_indices, offsets = _extend_matches(
        suffixes, words.ids, words.bounds[:-1], min_words
    )
    starts = suffixes["start"].to_numpy()[match_indices] + offsets
    doc_keys = batch_to_columns(
        suffixes.select(["doc_id", "version"]).take(match_indices)
    )
    yield merge_spans(doc_keys | {"start": starts, "end": starts + min_words})


def _flag_shared_prefixes(suffixes: pa.RecordBatch) -> np.ndarray:
    """Return the indices of suffixes that share a prefix bucket, as the first pass of the sort."""
    ranks = dense_ranks(suffixes["bucket"].to_numpy())
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


class _SortedSuffixes:
    """Sparse suffix array and longest common prefix (LCP) array for words read in one direction."""

    def __init__(
        self, ids: np.ndarray, origins: np.ndarray, lengths: np.ndarray, direction: int
    ):
        steps = np.arange(lengths.max(initial=0) + 1)
        words = ids.take(origins[:, None] + direction * steps, mode="clip") + 1
        words[steps >= lengths[:, None]] = 0
        self._order = np.argsort(words.astype(">u4").view(f"S{4 * len(steps)}").ravel())
        words = words[self._order]
        self._shared_with_next = ((words[1:] != words[:-1]) | (words[1:] == 0)).argmax(
            axis=1
        )

    def intervals(self, depth: int) -> np.ndarray:
        """Return each sequence's LCP interval id, grouping by the first ``depth`` words."""
        interval_ids = np.zeros(len(self._order), np.int64)
        interval_ids[self._order[1:]] = np.cumsum(self._shared_with_next < depth)
        return interval_ids


def _extend_matches(
    suffixes: pa.RecordBatch, ids: np.ndarray, origins: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find matches of ``min_words`` words with earlier suffixes, extending both left and right.

    ``origins`` gives the start of each suffix's context in ``ids``. For each match, returns the
    suffix index and the offset of the match from that origin.

    The best match to the right may not be the best to the left, so the left contexts are sorted as
    well. Every split of the match length between the two sides is then looked up in both arrays.
    """
    left_lengths, starts, ends = (
        suffixes[name].to_numpy() for name in ("lead", "start", "end")
    )
    right_lengths = ends - starts - left_lengths
    forward = _SortedSuffixes(ids, origins + left_lengths, right_lengths, 1)
    backward = _SortedSuffixes(ids, origins + left_lengths - 1, left_lengths, -1)
    doc_ranks = dense_ranks(
        suffixes["doc_id"].to_numpy(), suffixes["version"].to_numpy()
    )
    positions = doc_ranks << 32 | starts + left_lengths

    match_indices, offsets = [], []
    for left in range(left_lengths.max(initial=0) + 1):
        right = min_words - left
        eligible = np.flatnonzero((left_lengths >= left) & (right_lengths >= right))
        group_ids = dense_ranks(
            (forward.intervals(right) << 32 | backward.intervals(left))[eligible]
        )
        duplicates = eligible[
            positions[eligible] > group_min(positions[eligible], group_ids)
        ]
        match_indices.append(duplicates)
        offsets.append(left_lengths[duplicates] - left)
    return np.concatenate(match_indices), np.concatenate(offsets)
