"""Shared streaming utilities for micro-batch execution and time-window reads."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, unix_micros

from gameshelf.functions.times import to_microseconds, utc_date
from gameshelf.scratch import passing_stages
from gameshelf.session import overriding
from gameshelf.sources.store import ParquetTable, Partition
from gameshelf.sources.tables import stream_table

FILES_PER_BATCH = 10_000

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    job_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    out_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and a label that is stable across retries.

    ``job_name`` namespaces the checkpoint and batch labels so that jobs don't collide. Data staged
    during a batch is released when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_stages(stream_df.sparkSession):
            batch_handler(batch_df, f"{job_name}_{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_running_aggregate(
    job_name: str,
    aggregate_df: DataFrame,
    table: ParquetTable,
    out_dir: str,
    every: str | None = None,
) -> None:
    """Upsert the groups of a streaming aggregation that changed in each micro-batch.

    Aggregation state is stored in RocksDB, so its size isn't limited by memory.
    """
    with overriding(aggregate_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        run_stream(
            job_name,
            aggregate_df,
            lambda batch_df, _: table.upsert(batch_df),
            out_dir,
            every,
            "update",
        )


def stream_responses(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Union page and detail responses into one stream, with ``stage`` identifying the source."""
    pages_df, details_df = (
        stream_table(spark, data_dir, f"{stage}_responses", files_per_batch).withColumn(
            "stage", lit(stage)
        )
        for stage in ("page", "detail")
    )
    return pages_df.unionByName(details_df, allowMissingColumns=True)


def day_partition(time_col: str) -> Partition:
    """Return a partition spec for the UTC date of ``time_col``, in days since the Unix epoch."""
    return Partition("day", unix_date(utc_date(time_col)))


def read_time_window(
    table: ParquetTable,
    table_time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Read the rows of ``table`` that fall in time ranges around the events in ``events_df``.

    The table must be partitioned by the day of ``table_time_col``. Each day's events define one
    range, extended by ``before`` and ``after``. Partition pruning and file statistics limit the
    scan to those ranges, so an event that arrives months late only requires reading the minutes
    around it, not the months in between.
    """
    event_micros = unix_micros(event_time_col)
    daily_bounds = (
        events_df.groupBy(day_partition(event_time_col).value)
        .agg(F.min(event_micros), F.max(event_micros))
        .collect()
    )
    ranges = [
        (start - to_microseconds(before), end + to_microseconds(after))
        for _, start, end in daily_bounds
    ]
    micros_per_day = to_microseconds(timedelta(days=1))
    days = {
        day
        for start, end in ranges
        for day in range(start // micros_per_day, end // micros_per_day + 1)
    }
    return (
        table.read()
        .filter(col("day").isin(*days))
        .filter(_build_range_predicate(table_time_col, ranges))
        .drop("day")
    )


def _build_range_predicate(column: str, ranges: list[tuple[int, int]]) -> str:
    if len(ranges) > 1:
        return f"({_build_range_predicate(column, ranges[::2])} OR {_build_range_predicate(column, ranges[1::2])})"
    template = "({0} >= timestamp_micros({1}L) AND {0} <= timestamp_micros({2}L))"
    return template.format(column, *ranges[0]) if ranges else "false"
