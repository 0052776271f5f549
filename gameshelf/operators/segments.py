"""Cluster games by ratings and playtime."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    ln,
    struct,
    zeroifnull,
)

from gameshelf.functions.catalog import valid_metacritic, valid_playtime, valid_rating
from gameshelf.scratch import checkpoint

FEATURE_COLUMNS = ("rating_z", "metacritic_z", "log_playtime_z")

# K-means converges once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.02
MAX_ITERATIONS = 100


def standardize_features(games: DataFrame) -> DataFrame:
    """Return each game's ``id`` and three feature z-scores, imputing 0 for missing values."""
    raw_features = (valid_rating(), valid_metacritic(), ln(valid_playtime()))
    points = games.select(
        "id", *(value.alias(name) for name, value in zip(FEATURE_COLUMNS, raw_features))
    )
    # Rounding can give a constant feature a tiny nonzero stddev, so detect it with min and max.
    stats = points.selectExpr(
        *(
            f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))"
            for c in FEATURE_COLUMNS
        )
    ).first()
    return points.withColumns(
        {
            name: zeroifnull((col(name) - mean) / stddev) if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        }
    )


def assign_segments(points: DataFrame, num_segments: int = 8) -> DataFrame:
    """Add each point's ``segment`` using k-means on the distinct points, weighted by frequency."""
    features = array_to_vector(array(*FEATURE_COLUMNS))
    weighted_points = checkpoint(points.groupBy(*FEATURE_COLUMNS).count())
    if len(weighted_points.take(2)) < 2:
        return points.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        seed=1,
    )
    model = kmeans.fit(weighted_points.withColumn("features", features))
    return model.transform(points.withColumn("features", features)).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's number of ``games`` and its centroid."""
    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    return segmented.groupBy("segment").agg(count("*").alias("games"), *means)


def with_distance(segmented: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each game's segment and its Euclidean ``distance`` from that segment's centroid."""
    centroid_lookup = broadcast(
        centroids.select("segment", struct(*FEATURE_COLUMNS).alias("centre"))
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in FEATURE_COLUMNS
    )
    joined = segmented.join(centroid_lookup, "segment")
    return joined.selectExpr("id", "segment", f"sqrt({squared_distance}) AS distance")
