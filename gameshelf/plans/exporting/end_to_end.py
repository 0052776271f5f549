"""End-to-end pipelines that harvest, load and export.

Each ``out_dir`` corresponds to one run of the three stages. Rerunning with the same directory
resumes after the last completed stage. To ingest new responses, pass a new ``out_dir`` and set
``catalog_dir`` to the directory that contains ``catalog``. ``summary`` counts the records
harvested, the games stored and the games exported.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from gameshelf.operators.selection import number_games, filter_by_platform
from gameshelf.plans.exporting.export import DEFAULT_PLATFORM, EXPORT
from gameshelf.plans.harvesting import harvest
from gameshelf.plans.loading.load import add_harvest, harvested_records
from gameshelf.scratch import output_folder
from gameshelf.session import run_concurrently
from gameshelf.sources import folders
from gameshelf.sources.catalog import open_catalog, read_games
from gameshelf.sources.csv_files import read_csv, write_csv
from gameshelf.sources.reports import save_metrics


def wide_harvest_to_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Build a catalog from scratch using the wide harvest, and export all of it.

    Runs are loaded in start time order. A game whose first lookup failed is kept, with the
    placeholder as its description.
    """
    return _run(spark, data_dir, out_dir, catalog_dir, harvest.save_wide_harvest)


def narrow_harvest_to_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
    platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Add the narrow harvest's new games to the catalog, and export one platform's games.

    Games of all platforms are stored, keyed by the id in their detail record. The export includes
    both existing and new games.
    """
    games = read_games(spark, data_dir)
    return _run(
        spark,
        data_dir,
        out_dir,
        catalog_dir,
        harvest.save_narrow_harvest,
        games,
        platform,
    )


def _run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    catalog_dir: str | None,
    save_harvest: Callable[[SparkSession, str, str], None],
    seed: DataFrame | None = None,
    platform: str | None = None,
) -> DataFrame:
    out_dir = output_folder(spark, out_dir)
    harvest_dir = f"{out_dir}/harvest"
    export_dir = f"{out_dir}/export"
    snapshot_dir = f"{harvest_dir}/snapshot"

    def ensure_harvest() -> DataFrame:
        if not folders.is_finished(spark, harvest_dir):
            save_harvest(spark, data_dir, harvest_dir)
            folders.mark_finished(spark, harvest_dir)
        return harvested_records(spark, data_dir, snapshot_dir)

    records, catalog = run_concurrently(
        spark, ensure_harvest, lambda: open_catalog(spark, catalog_dir or out_dir, seed)
    )
    # The catalog records the load atomically with its data, so a crash can't leave it unrecorded.
    add_harvest(catalog, records, snapshot_dir)
    run_report = spark.read.schema("records BIGINT").parquet(
        f"{harvest_dir}/run_report"
    )

    if not all(
        folders.is_finished(spark, path) for path in (export_dir, f"{out_dir}/summary")
    ):
        observation = Observation()
        numbered = number_games(filter_by_platform(catalog.read(), platform))
        write_csv(numbered.observe(observation, count("*").alias("games")), export_dir)
        _write_summary(
            run_report, catalog.read(), observation.get["games"], f"{out_dir}/summary"
        )
    return read_csv(spark, export_dir, EXPORT)


def _write_summary(
    run_report: DataFrame, stored: DataFrame, exported_count: int, path: str
) -> None:
    """Write the row counts of each stage. Counting stored games reads only the Parquet footers."""
    counts = run_report.selectExpr("records AS harvested", "0 AS stored")
    sums = (zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
    metrics = counts.union(stored.selectExpr("0", "1")).agg(*sums)
    save_metrics(
        metrics.withColumn("exported", lit(exported_count).cast("bigint")), path
    )
