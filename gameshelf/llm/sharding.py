"""Shuffle documents reproducibly into shards, without sorting by a random key.

Rows are numbered in id order, and a keyed permutation maps each row number to a position.
Positions are assigned to shards round-robin. The mapping and its inverse are pure arithmetic, so
a data loader can find the row in any slot without reading an index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from gameshelf.llm.arrays import splitmix64
from gameshelf.llm.documents import unwrap_document, wrap_document
from gameshelf.operators.ordering import with_row_number
from gameshelf.shipping import ship_package

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``0 .. size - 1`` that needs no lookup table.

    A Feistel network permutes integers just wide enough to cover the range. Cycle walking reapplies
    it until each result is in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains",
    2002), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def positions_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, backwards=False)

    def numbers_at(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, backwards=True)

    def _walk(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._feistel(values[pending], backwards)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _feistel(self, values: np.ndarray, backwards: bool) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        halves = [values >> np.uint64(half_bits), values & mask]
        rounds = np.arange(_FEISTEL_ROUNDS)
        round_keys = splitmix64(
            splitmix64(np.array([self.seed])) + rounds.astype(np.uint64)
        )
        for i in rounds[::-1] if backwards else rounds:
            halves[i % 2] ^= splitmix64(halves[1 - i % 2] + round_keys[i]) & mask
        return halves[0] << np.uint64(half_bits) | halves[1]


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, text_hash: Column | None = None
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, all zero-based and contiguous.

    Shard sizes differ by at most one row. The row number in a given slot is
    ``Permutation(n_rows, seed).numbers_at([slot * n_shards + shard])``. The result depends on the
    ids and the seed, not on the input's physical layout. ``docs`` is read more than once.

    Every row gets its own slot, regardless of its text. Null ids sort first, and ties on id are
    broken by a hash of the text. Pass that as ``text_hash`` to omit the texts and avoid shuffling
    them. Empty input gives empty output. Existing columns with the three names are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(docs.sparkSession)
    permutation = Permutation(docs.count(), seed)

    @arrow_udf("bigint")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions_of(row_numbers.to_numpy()))

    version = xxhash64("text") if text_hash is None else text_hash
    wrapped_df = wrap_document(docs, doc_id=col("doc_id"), version=version)
    positioned_df = (
        with_row_number(wrapped_df, "number", order=["doc_id", "version"])
        .withColumn("number", col("number") - 1)
        .withColumn("position", permute_row_numbers("number"))
    )
    return unwrap_document(
        positioned_df,
        row_number=col("number"),
        shard=(col("position") % n_shards).cast("int"),
        slot=expr(f"position div {n_shards}"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet files to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot.

    Part P begins at slot ``P * rows_per_file``, so no task has to write a whole shard.
    """
    (
        sharded_df.withColumn("part", expr(f"slot div {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )
