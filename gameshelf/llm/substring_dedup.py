"""Remove passages that occur in an earlier document by counting windows in super-k-mer buckets.

This adapts k-mer counting from genomics (Li et al., "Memory Efficient Minimum Substring
Partitioning", 2013), with words in place of bases. The ``stretches`` module builds the super-k-mers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gameshelf.llm.arrays import (
    counts_to_bounds,
    flag_changes,
    group_min,
    counts_to_row_indices,
    concat_ranges,
)
from gameshelf.llm.spans import merge_spans, remove_spans
from gameshelf.llm.stretches import batch_to_columns, find_repeated_spans, unpack_words
from gameshelf.llm.tasks import Columns
from gameshelf.llm.words import Words


def remove_shared_passages(
    docs: DataFrame,
    width: int = 50,
    report: bool = True,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    Windows are matched exactly against the original input, before any removal. Returns all rows
    and columns of ``docs`` with the deduplicated ``text``. If ``report`` is true, adds ``n_words``,
    ``n_removed`` and the ``removed`` spans. ``bucket_limit`` has no effect on the result.

    Null, empty and short texts are unchanged. Duplicates within a document, or between rows with
    the same ``doc_id``, are ignored. Rows with a null ``doc_id`` are excluded from matching.
    Output columns overwrite existing columns of the same name, and ``n_chars`` is recomputed if
    present. Empty input gives empty output. Texts are never split, so a worker needs enough memory
    for tens of times the size of a text.
    """
    spans = find_repeated_spans(
        docs, width, _flag_exact_duplicates, _match_earlier_documents, bucket_limit
    )
    return remove_spans(docs, spans, report)


def _flag_exact_duplicates(
    rows: pa.RecordBatch, words: Words, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flag super-k-mers that have an exact duplicate in an earlier document.

    Identical super-k-mers less than a window apart, as in periodic text, are merged into one row.
    """
    texts = words.spell(rows["from"].to_numpy(), rows["to"].to_numpy())
    kmer_ids = texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(kmer_ids, stable=True)
    is_run_start = flag_changes(kmer_ids[order])
    is_run_start[1:] |= np.diff(rows["from"].to_numpy()[order]) >= width
    first_indices = order[is_run_start]
    ends = rows["end"].take(order[np.roll(is_run_start, -1)])
    rows = pa.record_batch(batch_to_columns(rows.take(first_indices)) | {"end": ends})
    return rows, _is_later_occurrence(
        rows["doc_id"].to_numpy(), kmer_ids[first_indices]
    )


def _match_earlier_documents(rows: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Match whole super-k-mers, then compare windows only in buckets with several distinct ones."""
    kmer_ids = rows["packed"].dictionary_encode().indices.to_numpy()
    is_duplicate = _is_later_occurrence(rows["doc_id"].to_numpy(), kmer_ids)
    yield merge_spans(batch_to_columns(rows.filter(is_duplicate)))

    buckets = np.cumsum(flag_changes(rows["bucket"].to_numpy()))
    in_mixed_bucket = group_min(kmer_ids, buckets) != -group_min(-kmer_ids, buckets)
    if (is_candidate := in_mixed_bucket & ~is_duplicate).any():
        yield _match_shared_windows(
            rows.filter(is_candidate), kmer_ids[is_candidate], width
        )


def _match_shared_windows(
    rows: pa.RecordBatch, kmer_ids: np.ndarray, width: int
) -> Columns:
    """Group equal windows of the distinct super-k-mers and return spans seen in earlier documents."""
    _, first_indices, kmer_ids = np.unique(
        kmer_ids, return_index=True, return_inverse=True
    )
    words = unpack_words(rows.take(first_indices))
    window_kmer_ids = counts_to_row_indices(words.window_counts(width))
    window_ids = words.window_classes(width)[words.window_starts(width)]
    is_duplicate = _is_later_occurrence(
        rows["doc_id"].to_numpy()[first_indices][window_kmer_ids], window_ids
    )
    counts = np.bincount(window_kmer_ids[is_duplicate], minlength=len(first_indices))
    offsets = concat_ranges(0, words.window_counts(width))[is_duplicate]

    # Propagate each distinct super-k-mer's matches to all of its rows.
    offsets = offsets[
        concat_ranges(counts_to_bounds(counts)[kmer_ids], counts[kmer_ids])
    ]
    row_indices = counts_to_row_indices(counts[kmer_ids])
    windows = rows.drop_columns("packed").take(row_indices)
    trailing_words = words.counts[kmer_ids[row_indices]] - offsets - width
    starts, ends = (windows[name].to_numpy() for name in ("start", "end"))
    window_bounds = {"start": starts + offsets, "end": ends - trailing_words}
    return merge_spans(batch_to_columns(windows) | window_bounds)


def _is_later_occurrence(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return doc_ids > group_min(doc_ids, group_ids)
