"""Summary statistics of the catalog by genre, platform and year.

Many games have the same list of genres or platforms. For additive measures, games are
pre-aggregated per list, so only the distinct lists are split and exploded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    expr,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from gameshelf.functions.catalog import (
    split_names,
    valid_metacritic,
    valid_playtime,
    valid_rating,
    year_number,
)

# Scales a 0-5 player rating to the 0-100 critic scale.
RATING_TO_PERCENT = 20

PLAYTIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def by_genre_and_year(games: DataFrame) -> DataFrame:
    """Compute counts and averages per genre and year, per genre, per year and overall."""
    measures = {
        "rating": valid_rating(),
        "metacritic": valid_metacritic(),
        "playtime": valid_playtime(),
    }
    pre_aggregated = games.groupBy("genres", _release_year()).agg(
        count("*").alias("games"),
        *(
            F.sum(value.cast("double")).alias(f"{name}_sum")
            for name, value in measures.items()
        ),
        *(count(value).alias(f"{name}_count") for name, value in measures.items()),
    )
    # The 'year' and 'all' grains use only a game's first genre, to avoid double counting.
    grains_expr = """stack(4,
        'genre_year', genre, release_year, true,
        'genre', genre, NULL, true,
        'year', NULL, release_year, coalesce(place, 0) = 0,
        'all', NULL, NULL, coalesce(place, 0) = 0
    ) AS (grain, genre, release_year, counts)"""
    return (
        pre_aggregated.select(
            "*", posexplode_outer(split_names("genres")).alias("place", "genre")
        )
        .selectExpr(grains_expr, "* EXCEPT (genre, release_year)")
        .filter("counts")
        .groupBy("grain", "genre", "release_year")
        .agg(
            F.sum("games").alias("games"),
            *(
                expr(f"try_divide(sum({m}_sum), sum({m}_count)) AS avg_{m}")
                for m in measures
            ),
        )
    )


def platform_shares(games: DataFrame) -> DataFrame:
    """Compute games, exclusives, share and prior-year share per platform and release year."""
    dated_games = games.select("platforms", _release_year()).filter(
        isnotnull("release_year")
    )
    # Safe to broadcast: four-digit years limit this to 10,000 rows.
    year_totals = broadcast(
        dated_games.groupBy("release_year").agg(count("*").alias("year_games"))
    )
    prior_year_totals = year_totals.selectExpr(
        "release_year + 1 AS release_year", "year_games AS games_before"
    )
    prior_year_window = (
        Window.partitionBy("platform").orderBy("release_year").rangeBetween(-1, -1)
    )
    return (
        dated_games.groupBy("release_year", "platforms")
        .count()
        .withColumn("names", split_names("platforms"))
        .withColumn("platform", explode("names"))
        .groupBy("release_year", "platform")
        .agg(
            F.sum("count").alias("games"),
            expr("sum(if(size(names) = 1, count, 0))").alias("exclusives"),
        )
        .withColumn("own_before", zeroifnull(F.sum("games").over(prior_year_window)))
        .join(year_totals, "release_year")
        .join(prior_year_totals, "release_year", "left")
        .selectExpr(
            "release_year",
            "platform",
            "games",
            "exclusives",
            "games / year_games AS share",
            "own_before / games_before AS previous_share",
        )
    )


def genre_affinity(games: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each ordered pair of co-occurring genres."""
    list_counts = (
        games.groupBy("genres")
        .count()
        .select(split_names("genres").alias("names"), "count")
    )
    total = list_counts.filter("size(names) > 0").agg(F.sum("count")).scalar()
    exploded = list_counts.withColumn("genre", explode("names"))
    genre_counts = exploded.groupBy("genre").agg(F.sum("count").alias("with_genre"))
    return (
        exploded.withColumn("other_genre", explode(array_remove("names", col("genre"))))
        .groupBy("genre", "other_genre")
        .agg(F.sum("count").alias("games"))
        .join(genre_counts, "genre")
        .join(genre_counts.toDF("other_genre", "with_other"), "other_genre")
        .selectExpr("*", "games / with_genre AS confidence")
        .select(
            "genre",
            "other_genre",
            "games",
            "confidence",
            (col("confidence") * total / col("with_other")).alias("lift"),
        )
    )


def score_agreement(games: DataFrame) -> DataFrame:
    """Compare critic and player scores per genre, over the games that have both."""
    scores = games.filter(
        valid_rating().isNotNull() & valid_metacritic().isNotNull()
    ).select(
        _explode_genres(),
        (col("rating") * RATING_TO_PERCENT).alias("player"),
        col("metacritic").cast("double").alias("critic"),
    )
    both_vary = expr("min(player) < max(player) AND min(critic) < max(critic)")
    # corr() would fail on zero variance instead of returning null.
    pearson = try_divide(
        covar_pop("player", "critic"), stddev_pop("player") * stddev_pop("critic")
    )
    return scores.groupBy("genre").agg(
        count("*").alias("games"),
        avg("player").alias("avg_player"),
        avg("critic").alias("avg_critic"),
        expr("avg(abs(player - critic))").alias("avg_distance"),
        when(both_vary, pearson).alias("correlation"),
    )


def playtime_quantiles(games: DataFrame) -> DataFrame:
    """Estimate playtime quantiles per genre. Each estimate is an observed value."""
    sketches = (
        games.filter(valid_playtime().isNotNull())
        .select(_explode_genres(), "playtime")
        .groupBy("genre")
        .agg(
            count("*").alias("games"),
            kll_sketch_agg_bigint("playtime", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in PLAYTIME_QUANTILES.items()
    )
    return sketches.select("genre", "games", *quantiles)


def _release_year() -> Column:
    return year_number("yearreleased").alias("release_year")


def _explode_genres() -> Column:
    return explode(split_names("genres")).alias("genre")
