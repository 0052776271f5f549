"""Ready-to-serve recommendation feeds."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators.neighbours import (
    top_rated_by_platform_and_genre,
    nearest_by_genre,
)
from gameshelf.operators.text_neighbours import nearest_by_description
from gameshelf.sources.catalog import read_games


def top_games_per_platform_genre(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top-rated games per platform and genre, for use as default recommendations.

    Ties are broken by Metacritic score, then by lowest id.
    """
    return top_rated_by_platform_and_genre(read_games(spark, data_dir), count)


def similar_games_by_genre(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each game, return the rated games with the most similar genres, highest rated first.

    Uses the Jaccard similarity of the two genre sets. Games with no genre in common are never
    recommended.
    """
    return nearest_by_genre(read_games(spark, data_dir), count)


def similar_games_by_description(
    spark: SparkSession, data_dir: str, count: int = 5, threshold: float = 0.5
) -> DataFrame:
    """For each game, return the games with the most similar descriptions.

    Uses the cosine similarity of TF-IDF vectors, which must be at least ``threshold``. Games
    without a usable description are excluded.
    """
    return nearest_by_description(read_games(spark, data_dir), count, threshold)
