"""Co-locate identical word windows without shuffling each window individually.

A window's minimiser is its short word n-gram with the smallest hash. Identical windows have the
same minimiser, and adjacent windows usually do too. A *super-k-mer* is the text covered by all
consecutive windows that share one minimiser. Shuffling super-k-mers by minimiser moves about three
times the corpus size, compared with fifty times for individual windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gameshelf.llm.arrays import flag_changes, splitmix64, counts_to_row_indices
from gameshelf.llm.documents import select_id_and_text
from gameshelf.llm.spans import SPAN_SCHEMA, merge_spans, text_version
from gameshelf.llm.tasks import Columns, map_buckets, map_chunks
from gameshelf.llm.words import Words

MINIMISER_WORDS = 6
MAX_BUCKET_SUPER_KMERS = 20_000
MAX_HOT_MINIMISERS = 1_000_000

_SAMPLE_FRACTION = 1 / 16
_MIN_BUCKET_SUPER_KMERS = 256
_SUPER_KMERS_PER_BATCH = 50_000
_SHUFFLE_SCHEMA = f"{SPAN_SCHEMA}, bucket BIGINT, lead INT, packed BINARY"

# Takes super-k-mers, their chunk's words and the window width. Returns the super-k-mers, possibly
# merged, and a mask of those that are repeated in full.
Prefilter = Callable[[pa.RecordBatch, Words, int], tuple[pa.RecordBatch, np.ndarray]]
# Takes the super-k-mers of complete buckets and the window width. Yields their repeated spans.
Matcher = Callable[[pa.RecordBatch, int], Iterator[Columns]]


def find_repeated_spans(
    docs: DataFrame,
    width: int,
    prefilter: Prefilter,
    match: Matcher,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Return the repeated word spans found by ``prefilter`` before the shuffle or ``match`` after.

    A super-k-mer carries its text's ``doc_id`` and ``version``, its ``start`` and ``end`` in that
    text, its ``bucket``, and ``lead``, the word offset of its minimiser. The text of prefiltered
    repeats isn't shuffled, so copies of a passage emit one super-k-mer per chunk. To limit skew, a
    minimiser with more than about ``bucket_limit`` super-k-mers is split: each of its windows is
    shuffled individually by its own hash.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    hot_minimisers = docs.sparkSession.sparkContext.broadcast(
        _find_hot_minimisers(texts, width, bucket_limit)
    )

    def emit_super_kmers(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(chunk["text"])
        super_kmers = _split_into_super_kmers(chunk, words, width, hot_minimisers.value)
        for start in range(0, len(super_kmers), _SUPER_KMERS_PER_BATCH):
            batch, is_repeat = prefilter(
                super_kmers[start : start + _SUPER_KMERS_PER_BATCH], words, width
            )
            yield _pack_super_kmers(batch.filter(~is_repeat), words)
            yield _to_resolved_spans(batch.filter(is_repeat))

    def match_buckets(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield batch_to_columns(chunk.filter(chunk["packed"].is_null()))
        yield from match(chunk.drop_null(), width)

    # A chunk's output depends on its contents, so sort to keep chunking stable across task retries.
    texts = texts.withColumn("version", text_version()).sortWithinPartitions(
        "doc_id", "version"
    )
    return map_buckets(
        map_chunks(texts, emit_super_kmers, _SHUFFLE_SCHEMA),
        "bucket",
        match_buckets,
        SPAN_SCHEMA,
    )


def unpack_words(super_kmers: pa.RecordBatch) -> Words:
    """Decompress shuffled super-k-mers and split them into words, treating each as one text."""
    decompress = zstandard.ZstdDecompressor().decompress
    return Words.of(
        pa.array(list(map(decompress, super_kmers["packed"].to_pylist())), pa.string())
    )


def batch_to_columns(rows: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(rows.column_names, rows.columns))


def _find_hot_minimisers(
    texts: DataFrame, width: int, bucket_limit: int | None
) -> np.ndarray:
    """Return the minimisers that exceed the bucket limit, most frequent first and capped at 8 MB.

    Frequencies are estimated from a sample, which affects bucket skew but never the result.
    """

    def count_minimisers(chunk: pa.RecordBatch) -> Iterator[Columns]:
        _, positions, minimisers = _compute_minimisers(Words.of(chunk["text"]), width)
        distinct, counts = np.unique(
            minimisers[flag_changes(positions)], return_counts=True
        )
        yield {"minimiser": distinct, "n": counts}
        yield {"minimiser": [None], "n": [counts.sum()]}

    top_counts = (
        map_chunks(
            texts.sample(_SAMPLE_FRACTION, 1),
            count_minimisers,
            "minimiser BIGINT, n BIGINT",
        )
        .groupBy("minimiser")
        .agg((F.sum("n") / _SAMPLE_FRACTION).alias("n"))
        .filter(col("n") > (bucket_limit or _MIN_BUCKET_SUPER_KMERS))
        .orderBy(desc("n"))
        .limit(MAX_HOT_MINIMISERS)
        .toArrow()
    )
    # The row with a null minimiser holds the total super-k-mer count.
    total = top_counts["n"].to_numpy().max(initial=0)
    top_counts = top_counts.drop_null()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = bucket_limit or min(MAX_BUCKET_SUPER_KMERS, total / n_partitions)
    return top_counts["minimiser"].to_numpy()[top_counts["n"].to_numpy() > limit]


def _compute_minimisers(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start, and the position and hash of its leftmost minimiser."""
    minimiser_width = min(MINIMISER_WORDS, width)
    hashes = words.window_hashes(minimiser_width).view(np.int64)
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes))
    n_covered = 1
    n_candidates = width - minimiser_width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step
    starts = words.window_starts(width)
    positions = min_keys[starts] & 0xFFFFFFFF
    return starts, positions, hashes[positions]


def _split_into_super_kmers(
    chunk: pa.RecordBatch, words: Words, width: int, hot_minimisers: np.ndarray
) -> pa.RecordBatch:
    """Return one row per super-k-mer. ``from`` and ``to`` are word offsets into the whole chunk."""
    starts, minimiser_positions, buckets = _compute_minimisers(words, width)
    if (is_hot := np.isin(buckets, hot_minimisers)).any():
        minimiser_positions[is_hot] = starts[is_hot]
        buckets[is_hot] = words.window_hashes(width).view(np.int64)[starts[is_hot]]
    first_indices = np.flatnonzero(flag_changes(minimiser_positions, buckets))
    lengths = np.diff(first_indices, append=len(starts)) + width - 1
    text_indices = counts_to_row_indices(words.window_counts(width))[first_indices]
    starts_in_text = starts[first_indices] - words.bounds[text_indices]
    return pa.record_batch(
        batch_to_columns(chunk.select(["doc_id", "version"]).take(text_indices))
        | {"start": starts_in_text, "end": starts_in_text + lengths}
        | {"from": starts[first_indices], "to": starts[first_indices] + lengths}
        | {
            "bucket": buckets[first_indices],
            "lead": minimiser_positions[first_indices] - starts[first_indices],
        }
    )


def _pack_super_kmers(super_kmers: pa.RecordBatch, words: Words) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = words.spell(super_kmers["from"].to_numpy(), super_kmers["to"].to_numpy())
    return batch_to_columns(super_kmers) | {
        "packed": list(map(compress, texts.to_pylist()))
    }


def _to_resolved_spans(super_kmers: pa.RecordBatch) -> Columns:
    """Convert super-k-mers to merged spans without text, which can pass through any bucket."""
    spans = merge_spans(batch_to_columns(super_kmers))
    nulls = pa.nulls(len(spans["start"]))
    buckets = splitmix64(splitmix64(spans["doc_id"]) + splitmix64(spans["start"])).view(
        np.int64
    )
    return spans | {"bucket": buckets, "lead": nulls, "packed": nulls}
