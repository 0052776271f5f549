"""Tests for corpus-wide counts aggregated across any number of bucket levels."""

from collections import Counter

import numpy as np
import pytest

from gameshelf.llm import tallies
from gameshelf.llm.arrays import hash_strings, splitmix64
from gameshelf.llm.tallies import Tally, map_with_global_counts
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_doc_ids, table


@pytest.mark.parametrize("fan_out", [3, 6, 256])
def test_global_counts_are_exact_for_every_text(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", fan_out)

    def compute_signatures(batch):
        return hash_strings(batch["text"]).view(np.int64)

    def count_batch(batch):
        ones = np.ones(len(batch), np.int64)
        doc_ids = batch["doc_id"].to_numpy()
        return Tally(
            compute_signatures(batch), ones, 0 * ones, 0 * ones, doc_ids
        ).summed()

    def attach_counts(batch, get_global_counts):
        totals = get_global_counts(count_batch(batch)).of(compute_signatures(batch))
        return {
            "doc_id": batch["doc_id"],
            "copies": totals.subsets,
            "leader": totals.leaders,
        }

    rows = with_doc_ids([f"text {n * n % 1_009 if n % 3 else 0}" for n in range(1_500)])
    schema = "doc_id BIGINT, copies BIGINT, leader BIGINT"
    result_df = map_with_global_counts(
        table(spark, rows), count_batch, attach_counts, schema, lot_bytes=9_000
    )
    text_counts = Counter(text for _, text in rows)
    max_id_by_text = {text: doc_id for doc_id, text in rows}
    assert collect_sorted_rows(result_df) == [
        (doc_id, text_counts[text], max_id_by_text[text]) for doc_id, text in rows
    ]


@pytest.mark.parametrize("lots", [1, 200, 20_000, 25_000_000])
def test_fan_out_per_batch_is_bounded_regardless_of_corpus_size(lots):
    signatures = np.sort(splitmix64(np.arange(100_000)).view(np.int64))
    route = tallies._Route.between(lots)
    shuffle_output = route.deal(Tally(*[signatures] * len(Tally._fields)), lots - 1)
    assert (
        len(shuffle_output["bucket"]) <= tallies.MAX_FAN_OUT
        and lots <= route.buckets < 1.1 * lots
    )
