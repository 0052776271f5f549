"""Train models on the catalog to predict missing attributes and cluster games."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import estimates, segments
from gameshelf.scratch import output_folder
from gameshelf.sources.catalog import read_games
from gameshelf.sources.reports import save_metrics
from gameshelf.sources.tables import save_table


def predict_metacritic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a Metacritic score for each game and write error metrics to ``evaluation``.

    ``predictions`` includes games that already have a score. Of those, 20% are held out to compare
    the model's error with a baseline that always predicts the mean.
    """
    out_dir = output_folder(spark, out_dir)
    estimated = estimates.estimate_metacritic(read_games(spark, data_dir))
    predictions = save_table(estimated, f"{out_dir}/predictions")
    save_metrics(estimates.score_errors(predictions), f"{out_dir}/evaluation")
    return predictions


def predict_missing_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a genre for each game with a description and write metrics to ``evaluation``.

    ``predictions`` uses only the name and description as features. Of the games with genres, 20%
    are held out to compare the model's hit rate with a most-frequent-genre baseline.
    """
    out_dir = output_folder(spark, out_dir)
    estimated = estimates.estimate_genre(read_games(spark, data_dir))
    predictions = save_table(estimated, f"{out_dir}/predictions")
    save_metrics(estimates.genre_hit_rates(predictions), f"{out_dir}/evaluation")
    return predictions.drop("known_genres")


def game_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 8
) -> DataFrame:
    """Cluster games by scores and playtime, and write segment sizes and centroids to ``centres``.

    Rating, Metacritic score and log playtime are standardized, with missing values imputed as the
    mean. ``distance`` measures how far a game is from its segment's centroid.
    """
    features = segments.standardize_features(read_games(spark, data_dir))
    segmented = segments.assign_segments(features, count)
    path = f"{output_folder(spark, out_dir)}/centres"
    return segments.with_distance(
        segmented, save_table(segments.segment_centres(segmented), path)
    )
