"""Row numbers and running aggregates that scale to datasets and groups of any size.

A window processes each group in one task, and an unpartitioned window processes all rows in one.
This module instead range-partitions rows into slices of roughly equal size. Each task scans one
slice and applies the carry-over from preceding slices, a table with at most one row per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    equal_null,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gameshelf.functions.evaluation import evaluate_once
from gameshelf.scratch import checkpoint

MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 40

_SLICE = "_slice"


@dataclass(frozen=True)
class Ordered:
    """Rows in a total order, optionally within groups. Create instances with ``Ordered.by``.

    Each method adds a column and can be chained. Full rows are shuffled only once, but the sort
    and value columns are scanned several times, so the input should be a table or a checkpoint
    rather than an expensive computation.
    """

    _scattered: DataFrame
    _arranged: DataFrame
    _order: Sequence[str]
    _groups: Sequence[str]
    _bounds: Column
    _slices: int

    @classmethod
    def by(
        cls,
        df: DataFrame,
        order: Sequence[str],
        within: Sequence[str] = (),
        num_slices: int | None = None,
        total: int | None = None,
    ) -> "Ordered":
        """Sort ``df`` ascending by ``order``, which must uniquely identify rows within a group.

        Pass the ``total`` row count, if known, to avoid an extra scan.
        """
        key = struct(*within, *order)
        total = df.count() if total is None else total
        num_slices = (num_slices or _choose_slice_count(df, total)) if total else 1
        bounds = (
            _sample_bounds(df, key, total, num_slices) if num_slices > 1 else array()
        )
        with_slice_ids = _with_slice(df, key, bounds, num_slices - 1)
        partitioned = with_slice_ids.repartitionById(num_slices, _SLICE)
        return cls(with_slice_ids, partitioned, order, within, bounds, num_slices)

    @property
    def rows(self) -> DataFrame:
        """The result, range-partitioned and sorted within each partition."""
        return self._arranged.drop(_SLICE)

    def row_number(self, name: str) -> "Ordered":
        """Number the rows of each group 1..N."""
        return self.running_sum(name, lit(1))

    def running_sum(self, name: str, value: Column) -> "Ordered":
        """Add the running sum within each group. ``value`` must not be null."""
        local = F.sum(value).over(self._so_far())
        return self._add(name, local, F.sum(value), F.sum, _add_offset)

    def running_max(self, name: str, value: Column) -> "Ordered":
        """Add the running maximum within each group, ignoring nulls."""
        local = F.max(value).over(self._so_far())
        return self._add(name, local, F.max(value), F.max, greatest)

    def previous(self, name: str, *columns: str) -> "Ordered":
        """Add the previous row's ``columns`` as a struct; null for the first row of a group."""
        value = struct(*columns)
        local = lag(value).over(self._in_slice())
        last_value = max_by(value, struct(*self._order))
        return self._add(name, local, last_value, last, coalesce)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self._groups).orderBy(*self._order)

    def _so_far(self) -> WindowSpec:
        return self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _add(
        self,
        name: str,
        local: Column,
        slice_agg: Column,
        accumulate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Ordered":
        """Add ``local``, combined with the accumulated aggregates of the preceding slices."""
        df = self._arranged.withColumn(name, local)
        if self._slices > 1:
            slice_key = [_SLICE, *self._groups]
            # Each window partition holds at most one row per slice.
            preceding_window = (
                Window.partitionBy(*self._groups)
                .orderBy(_SLICE)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            carry_overs = (
                self._scattered.filter(self._touches_bound())
                .groupBy(*slice_key)
                .agg(slice_agg.alias("_summary"))
                .select(
                    struct(*slice_key).alias("_at"),
                    accumulate("_summary").over(preceding_window).alias("_carried"),
                )
                .filter(isnotnull("_carried"))
            )
            # Only one group can span each slice boundary, so at most MAX_SLICES rows are broadcast.
            df = (
                df.join(
                    broadcast(carry_overs), struct(*slice_key) == col("_at"), "left"
                )
                .withColumn(name, combine(col(name), col("_carried")))
                .drop("_at", "_carried")
            )
        return replace(self, _scattered=df, _arranged=df)

    def _touches_bound(self) -> Column:
        """Check if the row's group matches a bound of its slice. Only such groups span slices."""
        if not self._groups:
            return lit(True)

        def matches_bound(index: Column) -> Column:
            bound = get(self._bounds, index)
            return reduce(
                and_, (equal_null(bound[name], name) for name in self._groups)
            )

        return matches_bound(col(_SLICE) - 1) | matches_bound(col(_SLICE))


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers 1..N, per group or globally."""
    return Ordered.by(df, order, within).row_number(name).rows


def with_next(
    df: DataFrame, name: str, order: Sequence[str], *columns: str
) -> DataFrame:
    """Add the next row's ``columns`` as a struct. The last row wraps around to the first.

    Unlike ``Ordered.previous``, this suits wide values because none are broadcast. The first row
    of each slice is copied to the end of the preceding slice. Ties are broken by ``columns``.
    """
    key, value = struct(*order), struct(*columns)
    total = df.count()
    num_slices = _choose_slice_count(df, total) if total else 1
    is_first = key == df.agg(F.min(key)).scalar()
    if num_slices > 1:
        bounds = _sample_bounds(df, key, total, num_slices)
        df = _with_slice(df, key, bounds, num_slices - 1)
        is_slice_start = get(bounds, col(_SLICE) - 1) == key
        prev_slice = when(is_first, size(array_compact(bounds)))
        prev_slice = prev_slice.when(
            is_slice_start, array_position(bounds, key).cast("int") - 1
        )
    else:
        df = df.withColumn(_SLICE, lit(0))
        prev_slice = when(is_first, 0)
    target_slices = posexplode(array(_SLICE, prev_slice)).alias("_visiting", "_place")
    slice_window = Window.partitionBy("_place").orderBy("_visiting", *order, *columns)
    return (
        df.select("*", target_slices)
        .filter("_place IS NOT NULL")
        .repartitionById(num_slices, "_place")
        .withColumn(name, lead(value).over(slice_window))
        .filter("_visiting = 0")
        .drop(_SLICE, "_visiting", "_place")
    )


def _add_offset(own: Column, carried: Column) -> Column:
    return own + zeroifnull(carried)


def _choose_slice_count(df: DataFrame, total: int) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_count = max(shuffle_partitions, math.ceil(total / MAX_SLICE_ROWS))
    return min(target_count, math.ceil(total / MIN_SLICE_ROWS), MAX_SLICES)


def _sample_bounds(df: DataFrame, key: Column, total: int, num_slices: int) -> Column:
    """Return the lower bounds of all slices after the first, as a sorted array.

    The bounds are sampled once and checkpointed, so slice assignment is stable across task
    reruns. The sample affects only how balanced the slices are, never the result.
    """
    sample = df.select(key.alias("key")).sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / total), 1
    )
    quantiles = f"transform(sequence(1L, {num_slices - 1}), n -> get(keys, n * size(keys) div {num_slices}))"
    sorted_keys = sample.agg(sort_array(collect_list("key")).alias("keys"))
    return checkpoint(sorted_keys.selectExpr(f"{quantiles} AS bounds")).scalar()


def _with_slice(
    df: DataFrame, key: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add the slice id (the number of bounds <= ``key``) using a codegen-friendly binary search."""
    slice_id = lit(0)
    for bit in reversed(range(num_bounds.bit_length())):
        probe = slice_id + (1 << bit)
        updated_id = when(try_element_at(bounds, probe) <= key, probe).otherwise(
            slice_id
        )
        df = df.withColumn(_SLICE, updated_id)
        slice_id = col(_SLICE)
    return df.withColumn(_SLICE, evaluate_once(slice_id))
