"""Monitor the service's responses while harvests are running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from gameshelf.operators import monitoring
from gameshelf.operators.joins import semi_join
from gameshelf.operators.listing import STATUS_IS_OK
from gameshelf.scratch import output_folder, stage_with_metrics
from gameshelf.sources.store import ParquetTable, Partition
from gameshelf.sources.tables import stream_table
from gameshelf.streaming.batches import (
    FILES_PER_BATCH,
    upsert_running_aggregate,
    run_stream,
    stream_responses,
)

HOURLY_SCHEMA = (
    {"stage": "STRING", "hour_start": "TIMESTAMP"}
    | dict.fromkeys(monitoring.HOURLY_COUNTS, "BIGINT")
    | {"failure_rate": "DOUBLE"}
)

FAILURES_SCHEMA = {
    "run_id": "BIGINT",
    "request_id": "BIGINT",
    "response_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
}
BURSTS_SCHEMA = {
    "run_id": "BIGINT",
    "burst_start": "TIMESTAMP",
    "burst_end": "TIMESTAMP",
    "failures": "BIGINT",
    "games_hit": "BIGINT",
}
# Failures are partitioned by run, with blocks of consecutive runs assigned round-robin.
RUNS_PER_PARTITION = 64
NUM_RUN_PARTITIONS = 4096


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert response volume, throttling and errors per stage and UTC hour into ``hourly``.

    The streaming state holds the running counts. It also retains every response ID for
    deduplication, since a duplicate can arrive arbitrarily late.
    """
    out_dir = output_folder(spark, out_dir)
    hourly_table = ParquetTable(
        spark, f"{out_dir}/hourly", HOURLY_SCHEMA, monitoring.HOUR_KEY
    ).create()
    responses_df = (
        stream_responses(spark, data_dir, files_per_batch)
        .select("stage", "response_id", "fetched_at", "status")
        .dropDuplicates(["stage", "response_id"])
    )
    upsert_running_aggregate(
        "fetch_health",
        monitoring.count_by_hour(responses_df),
        hourly_table,
        out_dir,
        every,
    )
    return hourly_table.read()


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert sequences of five or more failed lookups at most ten seconds apart into ``bursts``.

    A late failure can extend a burst or merge two, so each batch recomputes the bursts of every
    run with new failures from the ``failures`` table.
    """
    out_dir = output_folder(spark, out_dir)
    run_partition = Partition(
        "folder", expr(f"pmod(run_id div {RUNS_PER_PARTITION}, {NUM_RUN_PARTITIONS})")
    )
    failures_table = ParquetTable(
        spark, f"{out_dir}/failures", FAILURES_SCHEMA, partition=run_partition
    ).create()
    bursts_table = ParquetTable(
        spark, f"{out_dir}/bursts", BURSTS_SCHEMA, ["run_id"]
    ).create()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_failures_df, metrics = stage_with_metrics(
            batch_df, folders=collect_set(run_partition.value)
        )
        failures_table.append(new_failures_df, batch_label)
        candidates_df = failures_table.read().filter(
            col(run_partition.name).isin(metrics["folders"])
        )
        run_failures_df = semi_join(
            candidates_df.select(*FAILURES_SCHEMA), new_failures_df, "run_id"
        )
        bursts_table.upsert(monitoring.failure_bursts(run_failures_df))

    responses_df = stream_table(spark, data_dir, "detail_responses", files_per_batch)
    failures_df = responses_df.filter(f"NOT {STATUS_IS_OK}").select(*FAILURES_SCHEMA)
    run_stream("failure_bursts", failures_df, process_batch, out_dir, every)
    return bursts_table.read()
