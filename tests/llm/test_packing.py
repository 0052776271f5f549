import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gameshelf.llm import jobs
from gameshelf.llm.bin_plans import plan_bins
from gameshelf.llm.packing import tokenise_into_pieces, assemble_sequences, pack_pieces
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    table,
    tokenizer_path,
)


def plan_bin_contents(lengths, capacity):
    """Return the item lengths in each planned bin as (bins fixed by reduction, remaining bins)."""
    bins = {True: defaultdict(list), False: defaultdict(list)}
    for batch in plan_bins(Counter(lengths), capacity):
        for bin_id in range(batch.first_bin, batch.first_bin + batch.bins):
            assert sum(bins[batch.dominant][bin_id]) == batch.first_offset
            bins[batch.dominant][bin_id] += [batch.length] * batch.per_bin
    return list(bins[True].values()), list(bins[False].values())


@cache
def fewest_bins(lengths, capacity):
    if not lengths:
        return 0
    *other_lengths, longest = lengths
    subsets = {
        subset
        for size in range(len(lengths))
        for subset in combinations(other_lengths, size)
    }
    remainders = (
        Counter(other_lengths) - Counter(subset)
        for subset in subsets
        if longest + sum(subset) <= capacity
    )
    return 1 + min(
        fewest_bins(tuple(sorted(remainder.elements())), capacity)
        for remainder in remainders
    )


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def get_bin_loads(packed_df, capacity):
    loads = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert loads[sequence_id] == offset and offset + length <= capacity
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return loads


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 30).flatmap(
        lambda min_length: st.lists(
            st.integers(min_length, min_length + 45), max_size=9
        )
    )
)
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining_bins = plan_bin_contents(lengths, 75)
    remaining_lengths = tuple(sorted(sum(remaining_bins, [])))
    assert len(fixed_bins) + fewest_bins(remaining_lengths, 75) == fewest_bins(
        tuple(sorted(lengths)), 75
    )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30), max_size=9))
def test_batched_plan_matches_best_fit_decreasing(counts):
    fixed_bins, remaining_bins = plan_bin_contents(Counter(counts).elements(), 60)
    assert (
        Counter(sum(fixed_bins + remaining_bins, [])) == counts
        and max(map(sum, fixed_bins), default=0) <= 60
    )
    assert sorted(map(sum, remaining_bins)) == best_fit_loads(
        sum(remaining_bins, []), 60
    )


def test_reduction_fixes_bins_of_one_two_and_three_items():
    assert plan_bin_contents([99, 70, 30, 50, 26, 22, 21], 100) == (
        [[99], [70, 30], [50, 26, 22], [21]],
        [],
    )


def test_plan_for_a_trillion_pieces_stays_small():
    counts = {length: 10**11 // (length + 50) + length**2 for length in range(1, 4097)}
    plan = plan_bins(counts, 4096)
    assert len(plan) < 20_000 and sum(
        batch.bins * batch.per_bin for batch in plan
    ) == sum(counts.values())


def test_sample_is_packed_close_to_the_lower_bound(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    packed_df = jobs.pack_documents(spark, sample_dir)
    expected = sort_rows(reference_chunks(rows, "word_bpe_49k.json", 4096))
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == expected
    loads = get_bin_loads(packed_df, 4096)
    assert len(loads) <= -(-loads.total() // 4096) + 1


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "It's é ́ ΟΔΟΣ <|endoftext|>",
        generate_text(1, 20_000),
    ]
    rows = with_doc_ids(texts) + [(None, "a b"), (1, "c"), (1, "c")]
    pieces_df = tokenise_into_pieces(
        table(spark, rows, CONFLICTING_COLUMNS), tokenizer_path(name), 16, 1, by_word
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS size", "2 AS rank", "3 AS offset"), 16
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(reference_chunks(rows, name, 16))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    } == get_bin_loads(packed_df, 16)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(jobs.build_training_pieces(table(spark, [])), 4096).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 2"):
        pack_pieces(jobs.build_training_pieces(table(spark, [(1, "a b c")])), 2)
