"""Run all catalog maintenance stages in one job: load, refresh, repair and retire."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64, zeroifnull

from gameshelf.operators.snapshot_files import read_files
from gameshelf.plans.loading.load import add_files
from gameshelf.plans.loading.snapshots import quarantine
from gameshelf.plans.loading.upkeep import (
    merge_records,
    repair_descriptions,
    retire_games,
)
from gameshelf.schemas import GAMES, SNAPSHOT_FILES
from gameshelf.scratch import output_folder, passing_stages
from gameshelf.sources import folders
from gameshelf.sources.catalog import open_archive, open_catalog, read_games
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import compact_partitions, read_table, table_path

INPUTS = ("snapshot_files", "snapshot_records", "detail_responses")
LOADED_FILES = {"file_id": "BIGINT", "digest": "BIGINT", "batch": "INT"}
_FILE_KEY = ["file_id", "digest"]

log = logging.getLogger(__name__)


def maintain_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the ``catalog`` and ``archive`` tables in ``out_dir`` from all landed data.

    Runs four stages in order: load new snapshot files, merge the latest records, backfill missing
    descriptions, and archive withdrawn games. Rejected files go to ``quarantine``, and records
    that can't be merged go to ``without_id``. After each stage, both tables are plain Parquet
    directories containing their current rows. Returns every game with an ``archived`` flag.

    This is the entry point for scheduled runs. If the input is unchanged, it resumes after the
    last completed stage. If input files have been added, it starts a new pass.
    """
    out_dir = output_folder(spark, out_dir)
    input_fingerprint = folders.fingerprint(
        spark, [table_path(data_dir, name) for name in INPUTS]
    )
    files, records, responses = (read_table(spark, data_dir, name) for name in INPUTS)
    catalog = open_catalog(spark, out_dir, read_games(spark, data_dir))
    archive = open_archive(spark, out_dir)
    stages = {
        "load": partial(load_new_files, catalog, files, out_dir),
        "refresh": partial(merge_records, catalog, records, out_dir),
        "repair": partial(repair_descriptions, catalog, responses),
        "retire": partial(retire_games, catalog, archive, responses),
    }
    for name, run_stage in stages.items():
        marker_dir = f"{out_dir}/passes/{input_fingerprint}/{name}"
        if not folders.is_finished(spark, marker_dir):
            with passing_stages(spark):
                run_stage()
            folders.mark_finished(spark, marker_dir)
            log.info("finished the stage '%s' in %s", name, out_dir)

    active_games, archived_games = (
        spark.read.parquet(f"{out_dir}/{name}").select(
            *GAMES, lit(is_archived).alias("archived")
        )
        for name, is_archived in (("catalog", False), ("archive", True))
    )
    return active_games.union(archived_games)


def load_new_files(catalog: ParquetTable, files: DataFrame, out_dir: str) -> None:
    """Load valid files not loaded by an earlier pass, so no record gets a second surrogate key.

    Files are first registered in ``loaded_files`` with their batch number, and each batch is
    committed to the catalog once. Rejected files are not registered, so they load once fixed.
    """
    file_registry = ParquetTable(
        files.sparkSession, f"{out_dir}/loaded_files", LOADED_FILES
    ).create()
    registered = file_registry.read()
    files = files.withColumn("digest", xxhash64(*SNAPSHOT_FILES))
    (last_batch,) = registered.agg(zeroifnull(F.max("batch"))).first()
    if last_batch and not catalog.has(f"files_{last_batch}"):
        uncommitted = files.join(
            registered.filter(col("batch") == last_batch), _FILE_KEY, "left_semi"
        )
        add_files(read_files(uncommitted), catalog, out_dir, f"files_{last_batch}")

    new_files = read_files(files.join(registered, _FILE_KEY, "left_anti"))
    valid_files = new_files.filter("verdict = 'ok'").select(
        *_FILE_KEY, lit(last_batch + 1).alias("batch")
    )
    if valid_files.isEmpty():
        quarantine(new_files, out_dir)
    else:
        file_registry.append(compact_partitions(valid_files))
        add_files(new_files, catalog, out_dir, f"files_{last_batch + 1}")
