"""Preview the effects of loading pending records without modifying the catalog."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import loading, upkeep
from gameshelf.sources.catalog import read_games
from gameshelf.sources.tables import read_table


def new_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record that would be inserted for each game missing from the catalog.

    The earliest record is used in full, even if a later one is more complete. Records without an
    id are handled by ``assign_missing_ids``.
    """
    return loading.preview_new_games(*_read_records_and_games(spark, data_dir))


def assign_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the keys generated for records without an id, and any collisions with real ids.

    Each key is the maximum id stored at that point in the load, plus 1. ``displaced_records``
    counts the later records whose real id collides with that key and would be ignored.
    """
    return loading.preview_keys(*_read_records_and_games(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be stored or ignored, by snapshot and outcome.

    A stored record is ``inserted`` or ``given_key``. An ignored one is ``already_stored``,
    ``displaced`` by a generated key, or ``repeated`` within the load.
    """
    return loading.audit_load(*_read_records_and_games(spark, data_dir))


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored games that are stale because loads ignore newer records for existing ids.

    Each stored game is compared with its latest record for exact equality on all columns except
    year and description. ``refresh_catalog`` applies the changes.
    """
    return upkeep.stale_games(*_read_records_and_games(spark, data_dir))


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new games per day, to show when harvesting reaches diminishing returns.

    Returns one row per UTC day on which records were saved. ``known_games`` is the projected
    catalog size at the end of that day, excluding records without an id.
    """
    return loading.growth_by_day(*_read_records_and_games(spark, data_dir))


def _read_records_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "snapshot_records"), read_games(spark, data_dir)
