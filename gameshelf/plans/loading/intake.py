"""Incrementally ingest snapshot files from a directory, reading each file only once.

An intake is the batch of new files discovered by one job. They are registered in the
``taken_files`` table before any is read, and the catalog records the intake's label in the same
commit that adds its rows. A job interrupted in between leaves an uncommitted intake, which the
next job loads first.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gameshelf.operators.snapshot_files import read_files
from gameshelf.plans.loading.load import compute_load_stats, add_files
from gameshelf.scratch import output_folder, stage_with_metrics
from gameshelf.sources import snapshots
from gameshelf.sources.catalog import open_catalog
from gameshelf.sources.snapshots import FILE_VERSION
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import empty_table

_FILE_COLUMNS = {"intake": "BIGINT", "file_id": "BIGINT", "file_name": "STRING"}
_COUNT_COLUMNS = dict.fromkeys(
    ["records", "inserted", "given_key", "ignored"], "BIGINT"
)

INGESTED_FILES = _FILE_COLUMNS | FILE_VERSION
FILE_LOAD_STATS = (
    _FILE_COLUMNS | {"size_bytes": "BIGINT", "verdict": "STRING"} | _COUNT_COLUMNS
)


def load_new_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = 0,
    settle_seconds: float = 60.0,
) -> DataFrame:
    """Load the JSON array files that have arrived in ``data_dir`` since the previous run.

    Like ``load_snapshot_folder``, but for scheduled runs: files are never reread, so the cost
    scales with new arrivals and a record without an id is assigned a surrogate key only once.
    Files are identified by location and modification time, so a rewritten file, such as a
    corrected one, is ingested again. Files modified in the last ``settle_seconds`` may be
    incomplete and are deferred.

    Returns load statistics for the files loaded by this call. Each ``intake`` keeps its report and
    quarantine in ``intakes/NUMBER``. An ``out_dir`` tracks a single ``data_dir``.
    """
    out_dir = output_folder(spark, out_dir)
    is_stable = col("saved_at") <= datetime.now(UTC) - timedelta(seconds=settle_seconds)
    stable_files = snapshots.list_array_files(spark, data_dir, depth).filter(is_stable)
    catalog = open_catalog(spark, out_dir)
    file_registry = ParquetTable(
        spark, f"{out_dir}/taken_files", INGESTED_FILES, list(FILE_VERSION)
    ).create()

    def load_intake(intake_id: int) -> DataFrame:
        manifest = file_registry.read().filter(col("intake") == intake_id)
        files = read_files(snapshots.read_array_files(spark, data_dir, manifest))
        inserted = add_files(
            files, catalog, f"{out_dir}/intakes/{intake_id}", _intake_label(intake_id)
        )
        return compute_load_stats(files, inserted).withColumn("intake", lit(intake_id))

    last_intake_id, last_file_id = (
        file_registry.read()
        .selectExpr("nvl(max(intake), 0)", "nvl(max(file_id), 0)")
        .first()
    )
    load_stats = empty_table(spark, FILE_LOAD_STATS)
    if last_intake_id and not catalog.has(_intake_label(last_intake_id)):
        load_stats = load_stats.unionByName(load_intake(last_intake_id))

    new_files = stable_files.join(file_registry.read(), list(FILE_VERSION), "left_anti")
    new_files, metrics = stage_with_metrics(new_files, count=count("*"))
    if metrics["count"]:
        entries = snapshots.assign_file_ids(new_files, last_file_id).withColumn(
            "intake", lit(last_intake_id + 1)
        )
        file_registry.append(entries, count=metrics["count"])
        load_stats = load_stats.unionByName(load_intake(last_intake_id + 1))
    return load_stats


def _intake_label(intake_id: int) -> str:
    return f"intake_{intake_id}"
