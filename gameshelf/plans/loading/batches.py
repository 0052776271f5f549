"""Load snapshot records in batches that can be safely interrupted and resumed at any point."""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.ordering import Ordered
from gameshelf.operators.picking import keep_last
from gameshelf.plans.loading.load import insert_new
from gameshelf.schemas import GAMES, RECORD_ORDER, SNAPSHOT_POSITION, SNAPSHOT_RECORDS
from gameshelf.scratch import output_folder, passing_stages, stage
from gameshelf.sources.catalog import SOURCE_COLUMNS, open_catalog, read_games
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import read_table

BATCH_ROWS = 50_000_000
PROGRESS = {name: SNAPSHOT_RECORDS[name] for name in RECORD_ORDER}


class BatchLoader:
    """Resumable loader that stores its ``catalog`` and ``progress`` tables in ``out_dir``.

    Each batch is written first and then marked done. Progress is a high-water mark per snapshot,
    so late-arriving snapshots are still loaded. If the job stops between the two steps, the batch
    is replayed idempotently: its ids are already stored, and records without an id are
    deduplicated by their source position.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, seed: DataFrame | None = None
    ):
        self._catalog = open_catalog(spark, out_dir, seed)
        self._progress = ParquetTable(
            spark, f"{out_dir}/progress", PROGRESS, ["snapshot_id"]
        )
        self._progress.create()

    def run(self, records: DataFrame, batch_rows: int) -> None:
        """Load all records that aren't marked done."""
        for batch in self.pending_batches(records, batch_rows):
            with passing_stages(records.sparkSession):
                self.write(batch)
            self.mark_done(batch)

    def pending_batches(
        self, records: DataFrame, batch_rows: int
    ) -> Iterator[DataFrame]:
        """Yield the pending records in load order, in batches of up to ``batch_rows``."""
        pending = self._pending(records)
        total = pending.count()
        if total <= batch_rows:
            yield from [pending] if total else []
            return
        numbered = Ordered.by(pending, RECORD_ORDER, total=total).row_number("n").rows
        boundaries = numbered.filter(f"n % {batch_rows} = 0 OR n = {total}").select(
            _place()
        )
        saved_at = col("saved_at")
        for lower, upper in pairwise(
            [None, *sorted(bound for (bound,) in boundaries.collect())]
        ):
            # The separate timestamp predicates let Spark skip files that belong to other batches.
            batch = pending.filter(
                (saved_at <= _position_timestamp(upper))
                & (_place() <= _position_literal(upper))
            )
            if lower:
                batch = batch.filter(
                    (saved_at >= _position_timestamp(lower))
                    & (_place() > _position_literal(lower))
                )
            yield batch

    def write(self, batch: DataFrame) -> None:
        """Insert the batch's new games into the catalog."""
        existing = self._catalog.read()
        loaded_positions = existing.selectExpr(
            *(f"{SOURCE_COLUMNS[c]} AS {c}" for c in SNAPSHOT_POSITION)
        )
        new_without_id = batch.filter(isnull("id")).join(
            loaded_positions, list(SNAPSHOT_POSITION), "left_anti"
        )
        records = batch.filter(isnotnull("id")).unionByName(stage(new_without_id))
        insert_new(self._catalog, records, RECORD_ORDER, SOURCE_COLUMNS)

    def mark_done(self, batch: DataFrame) -> None:
        """Advance each snapshot's high-water mark so the batch is not reprocessed."""
        self._progress.upsert(keep_last(batch, ["snapshot_id"], RECORD_ORDER))

    def read(self) -> DataFrame:
        """Return the catalog, with the source position of each loaded row."""
        return self._catalog.read().select(*GAMES, "source_snapshot_id", "source_pos")

    def _pending(self, records: DataFrame) -> DataFrame:
        position = struct("saved_at", "pos")
        # Stage a copy, because the progress table is rewritten while batches are still being read.
        high_water_marks = stage(
            self._progress.read().select("snapshot_id", position.alias("done"))
        )
        joined = join_aggregate(records, high_water_marks, "snapshot_id", how="left")
        return joined.filter(isnull("done") | (position > col("done"))).drop("done")


def load_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Load snapshot records in batches, skipping those already processed for this ``out_dir``."""
    loader = BatchLoader(
        spark, output_folder(spark, out_dir), read_games(spark, data_dir)
    )
    loader.run(read_table(spark, data_dir, "snapshot_records"), batch_rows)
    return loader.read()


def load_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Simulate a worst-case crash of ``load_records``; the result matches an uninterrupted load.

    The batch size is capped at a third of the records. The first batch is written but not marked
    done. The load is then restarted, and rerun once more after it completes.
    """
    out_dir = output_folder(spark, out_dir)
    interrupted_loader = BatchLoader(spark, out_dir, read_games(spark, data_dir))
    records = read_table(spark, data_dir, "snapshot_records")
    batch_rows = min(batch_rows, math.ceil(records.count() / 3))
    first_batch = next(interrupted_loader.pending_batches(records, batch_rows), None)
    if first_batch is not None:
        interrupted_loader.write(first_batch)
    load_records(spark, data_dir, out_dir, batch_rows)
    return load_records(spark, data_dir, out_dir, batch_rows)


def _place() -> Column:
    """Return a record's position in load order, as an array of three integers."""
    return array(unix_micros("saved_at"), "snapshot_id", "pos")


def _position_literal(position: list[int]) -> Column:
    return lit(position).cast("ARRAY<BIGINT>")


def _position_timestamp(position: list[int]) -> Column:
    return timestamp_micros(lit(position[0]))
