"""The catalog table: one row per game, with lineage columns identifying its source record."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.schemas import ENTRY_POSITION, GAMES, RECORD_ORDER, SNAPSHOT_RECORDS
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import empty_table, read_table

# Snapshot lineage columns; null for rows not loaded from ``snapshot_records``.
SOURCE_COLUMNS = {name: f"source_{name}" for name in RECORD_ORDER}
# Harvest lineage columns; null for rows not loaded from a harvest.
HARVEST_COLUMNS = {name: f"source_{name}" for name in ENTRY_POSITION}

CATALOG = (
    GAMES
    | {source: SNAPSHOT_RECORDS[name] for name, source in SOURCE_COLUMNS.items()}
    | {source: ENTRY_POSITION[name] for name, source in HARVEST_COLUMNS.items()}
)


def open_catalog(
    spark: SparkSession, folder: str, seed: DataFrame | None = None
) -> ParquetTable:
    """Open the ``catalog`` in ``folder``, creating it from ``seed`` if it doesn't exist."""
    return _catalog_table(spark, folder).create(seed)


def open_archive(spark: SparkSession, folder: str) -> ParquetTable:
    """Open or create the ``archive`` in ``folder``, which holds games removed from the catalog."""
    return _archive_table(spark, folder).create()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``archive`` in ``folder``, or return an empty DataFrame if it doesn't exist."""
    archive = _archive_table(spark, folder)
    return archive.read() if archive.exists() else empty_table(spark, GAMES)


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read games from the ``catalog`` in ``data_dir``, falling back to the ``games`` table."""
    catalog = _catalog_table(spark, data_dir)
    if catalog.exists():
        return catalog.read().select(*GAMES)
    return read_table(spark, data_dir, "games")


def read_for_join(catalog: ParquetTable, rows: DataFrame) -> DataFrame:
    """Read a superset of the stored games matching ``rows``, which must have distinct ids.

    If there are fewer ids than buckets, they are pushed down as a filter so that Spark can prune
    the buckets that contain none of them.
    """
    ids = [
        str(game_id) for (game_id,) in rows.select("id").dropna().take(catalog.buckets)
    ]
    if len(ids) == catalog.buckets:
        return catalog.read()
    return catalog.read().filter(f"id IN ({', '.join(ids)})" if ids else "false")


def _catalog_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, f"{folder}/catalog", CATALOG, key=["id"])


def _archive_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, f"{folder}/archive", GAMES, key=["id"])
