"""Load snapshot files and saved harvests into the catalog table.

The target table is ``catalog`` in ``out_dir``. If it does not exist yet, it is seeded from the
input table ``games``, which no job modifies.
"""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, zeroifnull

from gameshelf.operators import snapshot_files
from gameshelf.operators.flattening import flatten, report_text
from gameshelf.operators.loading import InsertBatch, records_to_insert
from gameshelf.plans.harvesting.harvest import read_harvest
from gameshelf.plans.loading.snapshots import quarantine
from gameshelf.schemas import ENTRY_ORDER, FILE_RECORD_ORDER, GAMES, RUN_ORDER
from gameshelf.scratch import output_folder, stage
from gameshelf.session import run_concurrently
from gameshelf.sources.catalog import (
    HARVEST_COLUMNS,
    open_catalog,
    read_archive,
    read_games,
)
from gameshelf.sources.reports import write_report
from gameshelf.sources.snapshots import (
    list_array_files,
    assign_file_ids,
    read_array_files,
)
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import read_table


def load_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new games from all valid snapshot files and return the catalog.

    Also writes a ``report`` of every record and a ``quarantine`` of the rejected files.
    """
    out_dir = output_folder(spark, out_dir)
    files, catalog = run_concurrently(
        spark,
        lambda: snapshot_files.read_files(
            read_table(spark, data_dir, "snapshot_files")
        ),
        lambda: open_catalog(spark, out_dir, read_games(spark, data_dir)),
    )
    add_files(files, catalog, out_dir)
    return catalog.read().select(*GAMES)


def load_snapshot_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected: str | None = None,
    depth: int = 0,
) -> DataFrame:
    """Load the JSON array files in ``data_dir`` and return per-file load statistics.

    Like ``load_catalog``, but a new catalog starts empty. ``expected`` is the path to a Parquet
    manifest of the files to load, with ``location``, ``file_id``, ``file_name`` and ``saved_at``.
    A location may point into a subdirectory or be absolute. Without a manifest, all ``.json``
    files in the directory and up to ``depth`` levels of subdirectories are loaded, oldest first.
    Files may be compressed as ``.json.gz`` or ``.json.zst``.
    """
    if expected:
        manifest = spark.read.parquet(expected)
    else:
        manifest = assign_file_ids(list_array_files(spark, data_dir, depth))
    return load_folder(spark, data_dir, manifest, output_folder(spark, out_dir))


def load_folder(
    spark: SparkSession,
    source_dir: str,
    expected: DataFrame | None,
    out_dir: str,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Load files into the catalog in ``out_dir``, initializing it from ``seed`` if it is new.

    Returns each file's size and verdict; an absent file is 'missing' and a zero-byte file is
    'malformed'. Each record of a valid file counts as ``inserted`` (under its own id),
    ``given_key`` (assigned a surrogate key) or ``ignored`` (its id was already stored).
    """
    files = snapshot_files.read_files(read_array_files(spark, source_dir, expected))
    return compute_load_stats(
        files, add_files(files, open_catalog(spark, out_dir, seed), out_dir)
    )


def compute_load_stats(files: DataFrame, new_records: DataFrame) -> DataFrame:
    """Count each file's records by load outcome, given the ``new_records`` that were inserted."""
    null_id_count_expr = (
        "if(verdict = 'ok', bigint(size(filter(items.id, id -> id IS NULL))), 0)"
    )
    return (
        files.join(new_records.groupBy("file_id").count(), "file_id", "left")
        .withColumns(
            {"added": zeroifnull("count"), "given_key": expr(null_id_count_expr)}
        )
        .selectExpr(
            *("file_id", "file_name", "size_bytes", "verdict", "records"),
            "added - given_key AS inserted",
            "given_key",
            "if(verdict = 'ok', records - added, 0) AS ignored",
        )
    )


def load_harvest(
    spark: SparkSession, data_dir: str, snapshot_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a saved harvest snapshot without rerunning the harvest, and return the catalog.

    Runs are loaded in start-time order, and each new row records its source run, page and
    position. A missing or malformed snapshot fails before anything is stored.
    """
    records = harvested_records(spark, data_dir, snapshot_dir)
    catalog = open_catalog(
        spark, output_folder(spark, out_dir), read_games(spark, data_dir)
    )
    add_harvest(catalog, records, snapshot_dir)
    return catalog.read().select(*GAMES, *HARVEST_COLUMNS.values())


def harvested_records(
    spark: SparkSession, data_dir: str, snapshot_dir: str
) -> DataFrame:
    """Parse a snapshot's records once and add their run's start time. Unknown runs sort last."""
    runs = read_table(spark, data_dir, "harvest_runs").select(*RUN_ORDER)
    records = read_harvest(spark, snapshot_dir).join(runs, "run_id", "left")
    return stage(
        records.withColumn(
            "started_at", expr("nvl(started_at, TIMESTAMP '9999-01-01')")
        )
    )


def add_harvest(catalog: ParquetTable, records: DataFrame, snapshot_dir: str) -> None:
    """Insert a snapshot's new games, unless that snapshot is already committed to the catalog."""
    # Spark generates unique file names for each write, so one name identifies the snapshot.
    first_file = min(
        records.sparkSession.read.text(snapshot_dir).inputFiles(), default=""
    )
    label = f"harvest_{hashlib.sha256(first_file.encode()).hexdigest()[:16]}"
    if not catalog.has(label):
        insert_new(catalog, records, ENTRY_ORDER, HARVEST_COLUMNS, label)


def insert_new(
    catalog: ParquetTable,
    records: DataFrame,
    order_by: Sequence[str],
    lineage_cols: Mapping[str, str],
    label: str | None = None,
) -> None:
    """Insert the first record of each game that is not yet in the catalog.

    ``lineage_cols`` maps the records' source position columns to their names in the catalog.
    """
    new_records, count = _prepare_insert(catalog, records, order_by)
    catalog.append(
        flatten(new_records, *lineage_cols).withColumnsRenamed(dict(lineage_cols)),
        label,
        count,
    )


def add_files(
    files: DataFrame, catalog: ParquetTable, out_dir: str, label: str | None = None
) -> DataFrame:
    """Write the quarantine and report first, then insert the new records and return them."""
    records = snapshot_files.accepted_records(files)
    (new_records, count), *_ = run_concurrently(
        files.sparkSession,
        lambda: _prepare_insert(catalog, records, FILE_RECORD_ORDER),
        lambda: quarantine(files, out_dir),
        lambda: _write_record_report(records, f"{out_dir}/report"),
    )
    catalog.append(flatten(new_records), label, count)
    return new_records


def _prepare_insert(
    catalog: ParquetTable, records: DataFrame, order_by: Sequence[str]
) -> InsertBatch:
    existing = catalog.read()
    archived = read_archive(existing.sparkSession, catalog.parent)
    return records_to_insert(records, existing, order_by, archived)


def _write_record_report(records: DataFrame, path: str) -> None:
    """Write the report. No shuffle is needed: each file's records come from one row, in order."""
    reports = (
        flatten(records, "file_id", "pos")
        .withColumn("ingest_seq", col("pos") + 1)
        .withColumn("report", report_text("ingest_seq"))
    )
    write_report(reports, path, format_string("File %s", "file_id"))
