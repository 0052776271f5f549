"""Data quality checks for issues that would mislead consumers of an export."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import quality
from gameshelf.sources.catalog import read_games
from gameshelf.sources.tables import read_table


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalog column: null, distinct and empty counts, and maximum length.

    All counts are exact. Empty counts and length apply to string columns only.
    """
    return quality.profile_columns(read_games(spark, data_dir))


def catalog_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing names and descriptions, invalid dates and scores, and duplicate slugs.

    Returns one row per game and violated rule. Unknown dates and scores are not violations.
    """
    return quality.find_violations(read_games(spark, data_dir))


def spreadsheet_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exported values that a spreadsheet would truncate, round, reject or run as formulas."""
    return quality.find_spreadsheet_hazards(read_games(spark, data_dir))


def same_game_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored and pending ids that shared slugs identify as the same game.

    Matches are transitive. Each id is returned with the smallest id in its group and the
    group's size, which is usually 1.
    """
    stored = read_games(spark, data_dir).select("id", "slug")
    pending = read_table(spark, data_dir, "snapshot_records").select("id", "slug")
    return quality.group_by_slug(stored.unionByName(pending))
