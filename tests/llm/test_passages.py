"""Test both passage deduplication methods against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from gameshelf.llm import jobs, spans, stretches, suffix_dedup
from gameshelf.llm.substring_dedup import remove_shared_passages
from gameshelf.llm.suffix_dedup import remove_repeats
from gameshelf.llm.words import Words
from tests.helpers import assert_matches_statement, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    mutate_text,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
    split_words,
)

DEDUP_FUNCTIONS = [remove_shared_passages, remove_repeats]


def brute_force_deduplicate(rows, width, within_documents):
    first_occurrences, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            occurrence = (doc_id, start if within_documents else 0)
            if (
                first_occurrences.setdefault(
                    tuple(words[start : start + width]), occurrence
                )
                < occurrence
            ):
                duplicate_positions.update(range(start, start + width))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        result.append((doc_id, len(words), len(duplicate_positions), remaining_words))
    return sort_rows(result)


def collect_results(docs_df):
    rows = collect_sorted_rows(docs_df, "doc_id", "n_words", "n_removed", "text")
    return sort_rows((*fields, split_words(text)) for *fields, text in rows)


def generate_overlapping_texts(width):
    """Generate texts from roughly window-sized passages, repeated phrases and tiny vocabularies."""
    rng = random.Random(width)
    source_words = generate_text(0, 6 * width).split()

    def generate_passage():
        start = rng.randrange(4 * width)
        length = width + rng.randrange(-2, width)
        return rng.choice(
            [
                rng.choice([" ", "\n", " \t"]).join(
                    source_words[start : start + length]
                ),
                generate_text(rng.random(), length),
                generate_text(rng.random(), length, vocabulary=2),
                mutate_text(
                    rng.choice(["ha ", "to and fro "]) * length, rng.random(), 1
                ),
            ]
        )

    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_passage() for _ in range(rng.randrange(5)))
        for _ in range(150)
    ]
    texts += rng.choices(texts, k=30)
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
@pytest.mark.parametrize(
    "width, bucket_limit", [(50, None), (50, 1), (11, 40), (3, None)]
)
def test_deduplication_matches_brute_force(spark, remove, width, bucket_limit):
    rows = generate_overlapping_texts(width)
    result_df = remove(table(spark, rows), width, bucket_limit=bucket_limit)
    assert collect_results(result_df) == brute_force_deduplicate(
        rows, width, remove is remove_repeats
    )


def test_removes_expected_shared_passages_from_sample(spark, sample_dir):
    result_df = jobs.strip_shared_passages(spark, sample_dir)
    assert_matches_statement(result_df, "strip_shared_passages", sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert collect_sorted_rows(result_df) == [
        (*fields, sha256(" ".join(remaining_words).encode()).hexdigest())
        for *fields, remaining_words in brute_force_deduplicate(rows, 50, False)
    ]


def test_exact_duplicate_detection_relies_on_sorted_suffix_comparison(monkeypatch):
    batch = pa.record_batch(
        {"doc_id": [1, 2], "version": [0, 0], "text": [generate_text(0, 500)] * 2}
    )
    words = Words.of(batch["text"])
    super_kmers = stretches._split_into_super_kmers(batch, words, 50, np.zeros(0))

    def count_duplicates():
        _, is_local_duplicate = suffix_dedup._flag_local_duplicates(
            super_kmers, words, 50
        )
        packed_batch = pa.record_batch(stretches._pack_super_kmers(super_kmers, words))
        (matching_spans,) = suffix_dedup._find_matching_spans(packed_batch, 50)
        return (
            is_local_duplicate.sum(),
            (matching_spans["end"] - matching_spans["start"]).sum(),
        )

    assert count_duplicates() == (len(super_kmers) / 2, 500) and len(super_kmers) < 100
    monkeypatch.setattr(
        suffix_dedup._SortedSuffixes, "intervals", lambda self, depth: self._order
    )
    assert count_duplicates() == (0, 0)


def test_sample_keeps_only_first_occurrences(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert collect_results(
        jobs.strip_repeats(spark, sample_dir)
    ) == brute_force_deduplicate(rows, 50, True)


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, remove):
    passage = generate_text(1, 50)
    other_text = generate_text(2, 60)
    long_text = generate_text(3, 600_000)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f" a\n\n{passage} b\tc"),
        (2, other_text),
    ]
    rows += [(3, None), (4, long_text), (5, f"{long_text[4000:]} end")]
    result_df = remove(table(spark, rows, [*CONFLICTING_COLUMNS, "n_words", "n_chars"]))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_chars",
        "n_removed",
        "removed",
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_words", "n_chars", "removed", "cut"
    ) == [
        (None, passage, 50, len(passage), [], "cut"),
        (1, passage, 50, len(passage), [], "cut"),
        (1, passage, 50, len(passage), [], "cut"),
        (2, " a\n\nb\tc", 53, 7, [{"start": 1, "end": 51}], "cut"),
        (2, other_text, 60, len(other_text), [], "cut"),
        (3, None, 0, None, [], "cut"),
        (4, long_text, 600_000, len(long_text), [], "cut"),
        (5, "end", 599_001, 3, [{"start": 0, "end": 599_000}], "cut"),
    ]


@pytest.mark.parametrize("remove", DEDUP_FUNCTIONS)
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(table(spark, [])).isEmpty()


def test_partition_count_scales_with_span_count(spark, monkeypatch):
    monkeypatch.setattr(spans, "MAX_SPANS_PER_TASK", 2)
    result_df = remove_shared_passages(
        table(spark, with_doc_ids([generate_text(0, 50)] * 25))
    )
    assert result_df.rdd.getNumPartitions() == 13
    assert collect_sorted_rows(result_df.groupBy("n_removed").count()) == [
        (0, 1),
        (50, 24),
    ]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    max_bucket_sizes = []
    original_map_buckets = stretches.map_buckets

    def spy_map_buckets(df, key, *args):
        max_bucket_sizes.append(
            df.groupBy(key).count().agg({"count": "max"}).first()[0]
        )
        return original_map_buckets(df, key, *args)

    monkeypatch.setattr(stretches, "map_buckets", spy_map_buckets)
    passage = generate_text(0, 60)
    rows = with_doc_ids(
        [
            f"{generate_text(n, 49)} a{n} {passage} b{n} {generate_text(n + 0.5, 49)}"
            for n in range(3_000)
        ]
    )
    result_df = remove_shared_passages(table(spark, rows[1:]), bucket_limit=100)
    assert collect_sorted_rows(result_df.groupBy("n_removed").count()) == [
        (0, 1),
        (60, 2_998),
    ]
    assert max_bucket_sizes[0] < 300
