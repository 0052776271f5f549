"""Summarize and search the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import selection, summaries
from gameshelf.sources.catalog import read_games


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts, scores and playtime by genre and year. Subtotals count each game once.

    ``grain`` identifies the aggregation level. Averages exclude unrated games, zero playtimes and
    out-of-range scores. Games without a genre or a four-digit year are grouped under null.
    """
    return summaries.by_genre_and_year(read_games(spark, data_dir))


def platform_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's share of a year's releases, along with its prior-year share.

    A game counts towards all its platforms, and as an exclusive if it has just one. The prior-year
    share is null only if the catalog has no games from that year.
    """
    return summaries.platform_shares(read_games(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which genres co-occur more often than expected by chance.

    ``confidence`` is the share of a genre's games that also have the other genre. A ``lift`` above
    1 means this exceeds the other genre's share of all games that have a genre.
    """
    return summaries.genre_affinity(read_games(spark, data_dir))


def critic_player_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per genre whether player ratings are a good proxy for critic scores.

    Ratings are scaled to 100. The correlation is null if either score has zero variance.
    """
    return summaries.score_agreement(read_games(spark, data_dir))


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate playtime quantiles per genre, to distinguish short games from long ones.

    Only positive playtimes are included. The 50th, 90th and 99th percentiles are observed values.
    """
    return summaries.playtime_quantiles(read_games(spark, data_dir))


def catalog_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("dragon", "guild")
) -> DataFrame:
    """Find and rank the games whose name or description contains all of ``terms``.

    Terms are matched as substrings, ignoring ASCII case. Games with more occurrences rank
    higher.
    """
    return selection.search(read_games(spark, data_dir), terms)
