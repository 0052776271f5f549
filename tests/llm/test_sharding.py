import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from gameshelf.llm import jobs
from gameshelf.llm.sharding import Permutation, assign_shards, write_shards
from tests.helpers import list_data_files, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_doc_ids,
    read_sample_rows,
    table,
)


@given(st.integers(1, 3_000), st.integers(-(2**63), 2**63 - 1))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    indices = np.arange(size)
    positions = permutation.positions_of(indices)
    assert (np.sort(positions) == indices).all()
    assert (permutation.numbers_at(positions) == indices).all()


def test_permutation_matches_pure_python_feistel_network():
    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def permute(index):
        left, right = divmod(index, 32)
        for round_index in range(8):
            left, right = (
                right,
                left ^ splitmix64(right + splitmix64(splitmix64(5) + round_index)) % 32,
            )
        return index if (index := 32 * left + right) < 700 else permute(index)

    assert Permutation(700, 5).positions_of(range(700)).tolist() == list(
        map(permute, range(700))
    )


def test_permutation_decorrelates_adjacent_indices_in_a_trillion_rows():
    indices = np.arange(50_000)
    positions_a, positions_b = (
        Permutation(10**12, seed).positions_of(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, np.roll(positions_a, 1), positions_b])
            - np.eye(4)
        ).max()
        < 0.02
    )
    assert np.ptp(np.bincount(positions_a % 40)) < 250


def test_sample_shards_are_balanced_and_slots_match_permutation(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"].encode()) for row in read_sample_rows(sample_dir)
    )
    rows = collect_sorted_rows(jobs.shard_documents(spark, sample_dir))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in docs
    ]
    positions = [slot * 40 + shard for *_, shard, slot, _, _ in rows]
    assert Permutation(len(docs)).numbers_at(positions).tolist() == list(
        range(len(docs))
    )


def test_edge_case_slots_are_independent_of_row_order_and_partitioning(spark):
    rows = with_doc_ids([*EDGE_CASE_TEXTS, "x" * 3_000_000]) + [
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (1, "c"),
    ]
    rows += [(7, str(i)) for i in range(2_500)]
    docs_df = table(spark, rows, [*CONFLICTING_COLUMNS, "shard"])
    columns = ["doc_id", "text", "number", "shard", "slot"]
    result = collect_sorted_rows(assign_shards(docs_df, 7), *columns)
    assert result == collect_sorted_rows(
        assign_shards(table(spark, rows[::-1], CONFLICTING_COLUMNS).coalesce(1), 7),
        *columns,
    )
    assert [row[:3] for row in result] == sort_rows((*row, "number") for row in rows)
    assert Counter(slot * 7 + shard for *_, shard, slot in result) == Counter(
        range(len(rows))
    )


def test_shard_files_are_sorted_by_slot(spark, out_dir):
    write_shards(
        assign_shards(table(spark, with_doc_ids("abcdefghijk")), 2),
        out_dir,
        rows_per_file=4,
    )
    slots = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in list_data_files(out_dir)
    ]
    assert slots == [[0, 1, 2, 3], [4, 5], [0, 1, 2, 3], [4]]


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(table(spark, []), 40).isEmpty()
