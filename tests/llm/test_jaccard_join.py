import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gameshelf.llm import jaccard_join, jobs
from gameshelf.llm.arrays import splitmix64
from gameshelf.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from gameshelf.llm.segments import Segments
from gameshelf.llm.shingles import SimilarityConfig
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    mutate_text,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
)


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(rows, width=5, percent=80):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets, reverse=True):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in intersection_sizes.items()
        if 100 * n >= percent * union_sizes[pair]
    }


def brute_force_clusters(rows, width=5, percent=80):
    parents = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for pair in brute_force_similar_pairs(rows, width, percent):
        min_root, max_root = sorted(map(find_root, pair))
        parents[max_root] = min_root
    return sort_rows(
        (doc_id, len(get_shingles(text, width)), find_root(doc_id))
        for doc_id, text in rows
    )


def generate_near_duplicates(seed):
    """Generate texts of varying length, with duplicates, edits and truncations above and below the threshold."""
    rng, texts = random.Random(seed), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ntwo ",
        "É",
        "é",
    ]
    for length in (5, 6, 9, 12, 14, 17, 24, 33, 47, 60, 95, 140, 300):
        text = generate_text(length, length, vocabulary=rng.choice([4, 5_000]))
        texts += [text, text, text.upper()]
        texts += [
            mutate_text(text, rng.random(), 1 + n * length // 300) for n in range(9)
        ]
        texts += [
            " ".join(text.split()[: length * prefix_percent // 100])
            for prefix_percent in (64, 79, 81, 85, 92)
        ]
    template = generate_text(1, 150)
    texts += [
        mutate_text(template, rng.random(), rng.randrange(1, 9)) for _ in range(150)
    ]
    rng.shuffle(texts)
    return [(doc_id * 7 - 500, text) for doc_id, text in enumerate(texts)]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert collect_sorted_rows(
        jobs.group_near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(5, 80, 8_000), (2, 55, 1_000_000)]
)
def test_groups_near_threshold_match_brute_force(spark, width, percent, block_bytes):
    rows = generate_near_duplicates(width)
    docs_df = table(spark, rows, ["n_shingles", "component_id", "lot", "centrality"])
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(width, percent), block_bytes
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows, width, percent)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(3)
    representatives = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    similar_pairs = brute_force_similar_pairs(
        [(doc_id, text) for text, doc_id in representatives.items()]
    )
    duplicate_pairs = [
        (i, representatives[t])
        for i, t in rows
        if get_shingles(t) and i > representatives[t]
    ]
    expected = [(*pair, jaccard, False) for pair, jaccard in similar_pairs.items()]
    expected += [(*pair, 1.0, True) for pair in duplicate_pairs]
    assert collect_sorted_rows(
        find_similar_pairs(table(spark, rows), block_bytes=20_000)
    ) == sort_rows(expected)


def test_near_duplicates_of_one_text_skip_block_comparisons(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("two blocks were compared")

    monkeypatch.setattr(
        jaccard_join._SimilarityJoin, "spanning_links", staticmethod(fail_if_called)
    )
    text = generate_text(1, 200)
    rows = with_doc_ids([f"{text} {number}" for number in range(3_000)])
    groups_df = find_near_duplicate_groups(table(spark, rows))
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 3_000)
    ]


def test_prunes_candidate_pairs_for_templated_pages(spark, tmp_path, monkeypatch):
    spanning_links = jaccard_join._SimilarityJoin(SimilarityConfig(), 0).spanning_links
    log_path = tmp_path / "pairs.txt"

    def spy_spanning_links(left_block, right_block):
        with log_path.open("a") as log_file:
            log_file.write(f"{len(left_block) * len(right_block)}\n")
        return spanning_links(left_block, right_block)

    monkeypatch.setattr(
        jaccard_join._SimilarityJoin, "spanning_links", staticmethod(spy_spanning_links)
    )
    words = list(enumerate(generate_text(1, 200).split()))
    texts = [
        " ".join(f"own{n}" if index % 40 == 20 else w for index, w in words)
        for n in range(4_000)
    ]
    groups_df = find_near_duplicate_groups(
        table(spark, with_doc_ids([*texts, f"{texts[7]} again"]))
    )
    assert collect_sorted_rows(
        groups_df.filter("doc_id != component_id"), "doc_id", "component_id"
    ) == [(4_000, 7)]
    assert sum(map(int, log_path.read_text().split())) < 5 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 600_000)
    expected_rows = [
        (None, text),
        (None, text),
        (1, text),
        (3, long_text),
        (5, None),
        (6, None),
        (7, "a"),
        (7, "b"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text + " end"),
        (4, mutate_text(long_text, 1, 500)),
        (8, "B"),
    ]
    result_df = drop_near_duplicates(
        table(spark, expected_rows + duplicate_rows, CONFLICTING_COLUMNS)
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400), st.floats(0, 1), st.integers(30, 100), st.integers(0, 2**32)
)
def test_any_allocation_finds_candidate_pair_at_threshold(
    n_shared, left_fraction, percent, seed
):
    n_different = n_shared * (100 - percent) // percent
    n_left_only = round(n_different * left_fraction)
    shingles = splitmix64(np.arange(n_shared + n_different) + (seed << 12))
    shingle_sets = [shingles[: n_left_only + n_shared], shingles[n_left_only:]]
    left, right = (Segments.of(s, np.array([len(s)]), percent) for s in shingle_sets)
    allocation = left.allocate(
        *np.random.default_rng(seed).integers(9, size=(2, len(left.subsets)))
    )
    assert allocation.sum() == left.needs.sum()
    assert (
        np.isin(left.subsets[allocation > 0], right.subsets).any()
        or np.isin(left.subsets[allocation > 1], right.neighbours).any()
        or np.isin(left.neighbours[allocation[left.homes] > 1], right.subsets).any()
    )
