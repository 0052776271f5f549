"""Ingest snapshots as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, struct

from gameshelf.functions.times import utc_date
from gameshelf.operators import snapshot_files
from gameshelf.operators.flattening import flatten
from gameshelf.operators.picking import keep_first
from gameshelf.schemas import (
    GAMES,
    RECORD,
    RECORD_ORDER,
    SNAPSHOT_FILES,
    SNAPSHOT_RECORDS,
)
from gameshelf.scratch import output_folder, stage, stage_with_metrics
from gameshelf.sources.catalog import (
    SOURCE_COLUMNS,
    open_catalog,
    read_for_join,
    read_games,
)
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import compact_partitions, stream_table
from gameshelf.streaming.batches import FILES_PER_BATCH, run_stream

FILE_RECORDS_SCHEMA = {
    "file_id": "BIGINT",
    "saved_at": "TIMESTAMP",
    "pos": "INT",
} | RECORD
QUARANTINE_SCHEMA = SNAPSHOT_FILES | {"verdict": "STRING"}

# SQL expressions for each inspected file's contribution to the daily counts.
INTAKE_COUNTS = {
    "accepted_files": "int(verdict = 'ok')",
    "rejected_files": "int(verdict != 'ok')",
    "records": "if(verdict = 'ok', records, 0)",
    "records_without_id": "if(verdict = 'ok', size(filter(items, i -> i.id IS NULL)), 0)",
}
INTAKE_SCHEMA = {"saved_on": "DATE"} | dict.fromkeys(INTAKE_COUNTS, "BIGINT")


def stream_load_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load the earliest record for each game into ``catalog``.

    Records are ordered by save time, not arrival time, so an earlier record that arrives late
    replaces the stored one. Games in the initial catalog are never updated. Records with a null ID
    go to ``without_id``. Only a batch that replaces a stored record rewrites the table; other
    batches append files. A small batch reads only the buckets for its IDs.
    """
    out_dir = output_folder(spark, out_dir)
    catalog = open_catalog(spark, out_dir, read_games(spark, data_dir))
    null_id_table = ParquetTable(
        spark, f"{out_dir}/without_id", SNAPSHOT_RECORDS
    ).create()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        null_id_table.append(
            compact_partitions(batch_df.filter(isnull("id"))), batch_label
        )
        changes_df = flatten(
            _filter_earlier_than_stored(batch_df, catalog), *RECORD_ORDER, "source"
        )
        staged_df, metrics = stage_with_metrics(
            changes_df.withColumnsRenamed(SOURCE_COLUMNS),
            all=count("*"),
            late=count("source"),
        )
        if metrics["late"]:
            catalog.upsert(staged_df)
        elif metrics["all"]:
            catalog.append(staged_df, count=metrics["all"])

    records_df = stream_table(spark, data_dir, "snapshot_records", files_per_batch)
    run_stream("load_catalog", records_df, process_batch, out_dir, every)
    return catalog.read().select(*GAMES)


def _filter_earlier_than_stored(
    batch_df: DataFrame, catalog: ParquetTable
) -> DataFrame:
    source = struct(
        *(col(column).alias(name) for name, column in SOURCE_COLUMNS.items())
    )
    earliest_df = stage(
        keep_first(batch_df.filter(isnotnull("id")), ["id"], RECORD_ORDER)
    )
    existing_df = (
        read_for_join(catalog, earliest_df)
        .select("id", source.alias("source"))
        .hint("merge")
    )
    # A catalog row with no source record has a struct of nulls, which sorts before any record.
    is_new_or_earlier = isnull("source") | (struct(*RECORD_ORDER) < col("source"))
    return earliest_df.join(existing_df, "id", "left").filter(is_new_or_earlier)


def stream_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Load valid files into ``records``, send the rest to ``quarantine``, and count both by day."""
    out_dir = output_folder(spark, out_dir)
    records_table = ParquetTable(
        spark, f"{out_dir}/records", FILE_RECORDS_SCHEMA
    ).create()
    quarantine_table = ParquetTable(
        spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA
    ).create()
    intake_table = ParquetTable(spark, f"{out_dir}/intake", INTAKE_SCHEMA).create()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        inspected_df = snapshot_files.read_files(batch_df)
        records_table.append(snapshot_files.accepted_records(inspected_df), batch_label)
        quarantine_table.append(
            compact_partitions(snapshot_files.rejected_files(inspected_df)), batch_label
        )
        counts = (
            expr(f"sum({expression}) AS {name}")
            for name, expression in INTAKE_COUNTS.items()
        )
        intake_table.append(
            inspected_df.groupBy(utc_date("saved_at").alias("saved_on")).agg(*counts),
            batch_label,
        )

    files_df = stream_table(spark, data_dir, "snapshot_files", files_per_batch)
    run_stream("snapshot_files", files_df, process_batch, out_dir, every)
    return (
        intake_table.read()
        .groupBy("saved_on")
        .agg(*(F.sum(name).alias(name) for name in INTAKE_COUNTS))
    )
