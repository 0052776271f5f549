"""Compute corpus-wide counts for the signatures of each text.

Texts are hash-partitioned into batches of a few MB (the ``lot`` column). Each batch pre-aggregates
its signatures and sends each distinct one to a bucket, packed into arrays. The bucket sums the
counts and returns totals only for signatures that also occur in another batch. A signature present
in every text therefore costs one entry per batch, with no list of document ids attached, and the
texts themselves are shuffled only once.

Each sender writes to at most ``MAX_FAN_OUT`` buckets. With more batches than that, aggregation is
multi-level: buckets forward partial sums, and each level resolves one more digit of a signature's
final bucket id. The row count thus grows linearly with the number of batches, and no bucket
receives more than one batch's worth of data at any scale.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from gameshelf.llm.arrays import (
    flag_changes,
    from_blobs,
    counts_to_row_indices,
    to_blobs,
)
from gameshelf.llm.tasks import ROW_BYTES, Columns, map_cogroups, map_groups

MAX_FAN_OUT = 256

_MIN_BATCH_BYTES = 128 << 10


class Tally(NamedTuple):
    """Counts per signature, as parallel arrays."""

    signatures: np.ndarray
    # Number of sets that have the signature as a subset, and as a one-deletion neighbour.
    subsets: np.ndarray
    neighbours: np.ndarray
    # Highest centrality among the sets counted in ``subsets``, and the largest id with that value.
    centralities: np.ndarray
    leaders: np.ndarray

    def take(self, indices: np.ndarray) -> "Tally":
        return Tally(*(column[indices] for column in self))

    def summed(self) -> "Tally":
        """Aggregate to one row per distinct signature, in ascending order."""
        rows = self.take(np.argsort(self.signatures))
        starts = np.flatnonzero(flag_changes(rows.signatures))
        max_centralities = np.maximum.reduceat(rows.centralities, starts)
        is_max = rows.centralities == np.repeat(
            max_centralities, np.diff(starts, append=len(rows.leaders))
        )
        return Tally(
            rows.signatures[starts],
            np.add.reduceat(rows.subsets, starts),
            np.add.reduceat(rows.neighbours, starts),
            max_centralities,
            np.maximum.reduceat(
                np.where(is_max, rows.leaders, np.iinfo(np.int64).min), starts
            ),
        )

    def of(self, signatures: np.ndarray) -> "Tally":
        """Look up ``signatures`` in an aggregated tally, which must contain all of them."""
        return self.take(pd.Index(self.signatures).get_indexer(signatures))


_PACKED_SCHEMA = "sender INT, bucket INT, " + ", ".join(
    f"{name} BINARY" for name in Tally._fields
)


def map_with_global_counts(
    texts: DataFrame,
    count: Callable[[pa.RecordBatch], Tally],
    transform: Callable[[pa.RecordBatch, Callable[[Tally], Tally]], Columns],
    schema: str,
    lot_bytes: int,
) -> DataFrame:
    """Apply ``transform`` to each batch of ``texts``, with access to corpus-wide counts.

    ``count`` returns a batch's aggregated local tally. ``transform`` receives the batch and a
    function that updates that tally with the global counts.
    """
    num_batches = _number_of_batches(texts, lot_bytes)
    batched_df = texts.withColumn(
        "lot", pmod(F.hash("doc_id", "text"), lit(num_batches))
    )
    route = _Route.between(num_batches)

    def emit_local_counts(rows: pa.RecordBatch) -> Columns:
        return route.deal(count(rows), rows["lot"][0].as_py())

    def transform_batch(rows: pa.RecordBatch, answers: pa.RecordBatch) -> Columns:
        return transform(rows, partial(_apply_global_counts, answers))

    updates_df = _aggregate_buckets(
        map_groups(batched_df, "lot", emit_local_counts, _PACKED_SCHEMA), route
    )
    return map_cogroups(
        batched_df,
        updates_df.withColumnRenamed("sender", "lot"),
        ["lot"],
        transform_batch,
        schema,
    )


class _Route(NamedTuple):
    """Routing to one level of ``buckets``; sets the bucket id digit with place value ``stride``."""

    buckets: int
    fan_out: int
    stride: int

    @classmethod
    def between(cls, num_batches: int) -> "_Route":
        """Return the first routing step, using the fewest levels that give a bucket per batch."""
        levels = next(
            levels
            for levels in itertools.count(1)
            if MAX_FAN_OUT**levels >= num_batches
        )
        fan_out = next(
            fan_out for fan_out in itertools.count(1) if fan_out**levels >= num_batches
        )
        return cls(fan_out**levels, fan_out, fan_out ** (levels - 1))

    def deal(self, aggregated: Tally, sender: int) -> Columns:
        final_buckets = ((aggregated.signatures >> 32) + 2**31) * self.buckets >> 32
        buckets = final_buckets - final_buckets % self.stride + sender % self.stride
        return _pack(aggregated, np.full(len(buckets), sender), buckets)


def _aggregate_buckets(packed: DataFrame, route: _Route) -> DataFrame:
    """Recursively aggregate the buckets at ``route``'s level and return updates for their senders."""
    if route.stride == 1:
        return map_groups(
            packed,
            "bucket",
            lambda rows: _compute_count_updates(rows, rows[:0]),
            _PACKED_SCHEMA,
        )
    next_route = route._replace(stride=route.stride // route.fan_out)

    def forward_partial_sums(rows: pa.RecordBatch) -> Columns:
        return next_route.deal(_unpack(rows)[0].summed(), rows["bucket"][0].as_py())

    parent_updates = _aggregate_buckets(
        map_groups(packed, "bucket", forward_partial_sums, _PACKED_SCHEMA), next_route
    )
    parent_updates = parent_updates.withColumn("bucket", col("sender"))
    return map_cogroups(
        packed, parent_updates, ["bucket"], _compute_count_updates, _PACKED_SCHEMA
    )


def _number_of_batches(texts: DataFrame, lot_bytes: int) -> int:
    total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / lot_bytes),
        min(2 * cores, math.ceil(total_bytes / _MIN_BATCH_BYTES)),
    )


def _compute_count_updates(
    packed: pa.RecordBatch, from_above: pa.RecordBatch
) -> Columns:
    """Return totals that differ from a sender's local counts, skipping neighbour-only signatures."""
    entries, row_indices = _unpack(packed)
    totals = _apply_global_counts(from_above, entries.summed()).of(entries.signatures)
    is_shared = (
        totals.subsets + totals.neighbours > entries.subsets + entries.neighbours
    )
    update_indices = np.flatnonzero(is_shared & (totals.subsets > 0))
    senders, buckets = (
        packed[name].to_numpy()[row_indices[update_indices]]
        for name in ("sender", "bucket")
    )
    return _pack(totals.take(update_indices), senders, buckets)


def _apply_global_counts(answers: pa.RecordBatch, own: Tally) -> Tally:
    """Update the aggregated tally ``own`` in place with the global totals in ``answers``."""
    totals = _unpack(answers)[0]
    indices = np.searchsorted(own.signatures, totals.signatures)
    for column, values in zip(own, totals):
        column[indices] = values
    return own


def _pack(tally: Tally, senders: np.ndarray, buckets: np.ndarray) -> Columns:
    """Serialize each run of entries with the same sender and bucket into one row."""
    starts = np.flatnonzero(flag_changes(senders, buckets))
    bounds = np.append(starts, len(senders))
    blobs = {
        name: to_blobs(column.astype("<i8"), bounds)
        for name, column in tally._asdict().items()
    }
    return {"sender": senders[starts], "bucket": buckets[starts]} | blobs


def _unpack(packed: pa.RecordBatch) -> tuple[Tally, np.ndarray]:
    """Deserialize all entries and return them with their source row indices."""
    columns, bounds = zip(*(from_blobs(packed[name], "<i8") for name in Tally._fields))
    return Tally(*columns), counts_to_row_indices(np.diff(bounds[0]))
