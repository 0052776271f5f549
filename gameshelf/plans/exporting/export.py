"""Write the catalog as CSV files in ``export``, each small enough for one spreadsheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gameshelf.operators import selection
from gameshelf.schemas import GAMES
from gameshelf.scratch import output_folder
from gameshelf.sources.catalog import read_games
from gameshelf.sources.csv_files import (
    MAX_SHEET_RECORDS,
    safe_folder_name,
    read_csv,
    write_csv,
)

EXPORT = {"row_no": "BIGINT"} | GAMES

DEFAULT_PLATFORM = "playstation"


def export_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    records_per_file: int = MAX_SHEET_RECORDS,
) -> DataFrame:
    """Export all games, with row numbers assigned in id order across all files."""
    games = read_games(spark, data_dir)
    return export_games(
        games, f"{output_folder(spark, out_dir)}/export", None, records_per_file
    )


def export_platform_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    platform: str = DEFAULT_PLATFORM,
    records_per_file: int = MAX_SHEET_RECORDS,
) -> DataFrame:
    """Export the games whose platform list contains ``platform``, numbered in id order.

    The platform is matched as a substring, ignoring ASCII case.
    """
    path = f"{output_folder(spark, out_dir)}/export"
    return export_games(read_games(spark, data_dir), path, platform, records_per_file)


def export_per_platform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    records_per_file: int = MAX_SHEET_RECORDS,
) -> DataFrame:
    """Export games partitioned by platform, with row numbers starting at 1 in each partition.

    The partition key is the full platform name in ASCII lower case, and a game is exported once per
    platform. Names that are unsafe in a path get a checksum in place of their unsafe characters.
    """
    numbered = selection.number_per_platform(read_games(spark, data_dir))
    sanitized = numbered.withColumn("platform", safe_folder_name(col("platform")))
    write_csv(
        sanitized.sortWithinPartitions("platform", "row_no"),
        f"{output_folder(spark, out_dir)}/export",
        records_per_file,
        folder="platform",
    )
    return numbered


def export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as CSV without row numbers, and read it back as a downstream job would.

    The round trip is lossless: nulls and empty strings stay distinct, and no text is trimmed.
    """
    path = f"{output_folder(spark, out_dir)}/export"
    write_csv(read_games(spark, data_dir), path)
    return read_csv(spark, path, GAMES)


def export_games(
    games: DataFrame,
    path: str,
    platform: str | None = None,
    records_per_file: int = MAX_SHEET_RECORDS,
) -> DataFrame:
    """Export ``games``, optionally filtered by platform, and return the rows read back from CSV."""
    filtered = selection.filter_by_platform(games, platform)
    write_csv(selection.number_games(filtered), path, records_per_file)
    return read_csv(games.sparkSession, path, EXPORT)
