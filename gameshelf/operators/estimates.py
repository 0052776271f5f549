"""Models that impute missing Metacritic scores and genres in the catalog.

Labelled games with an id divisible by 5 are held out as the 'test' split and are never used
for training.
"""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    ln,
    size,
    struct,
    when,
    zeroifnull,
)

from gameshelf.functions.catalog import (
    METACRITIC_RANGE,
    lacks_description,
    split_names,
    valid_metacritic,
    valid_playtime,
    valid_rating,
    words,
    year_number,
)
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.picking import keep_first
from gameshelf.scratch import stage

HOLDOUT_MODULUS = 5

LABEL_FEATURES = 128
RIDGE_PENALTY = 0.05
# Years are clamped to this range so that outliers from typos can't distort the model.
PLAUSIBLE_YEARS = (1970, 2050)


def estimate_metacritic(games: DataFrame) -> DataFrame:
    """Predict every game's Metacritic score using ridge regression on its other columns."""
    featurized = _with_score_features(
        games.withColumn(
            "subset", _assign_split(valid_metacritic().isNotNull(), "unscored")
        )
    )
    train = featurized.filter("subset = 'train'")
    if train.isEmpty():
        return featurized.selectExpr(
            "id", "subset", "metacritic", "double(NULL) AS predicted"
        )
    regression = LinearRegression(
        labelCol="metacritic", regParam=RIDGE_PENALTY, solver="normal"
    )
    # Round off floating-point noise from the nondeterministic summation order across tasks.
    predicted = F.round(_clamp(col("prediction"), *METACRITIC_RANGE), 3).alias(
        "predicted"
    )
    model = regression.fit(train)
    return model.transform(featurized).select("id", "subset", "metacritic", predicted)


def score_errors(predictions: DataFrame) -> DataFrame:
    """Compute test RMSE for the model and for a baseline that predicts the training mean."""
    train_mean = predictions.filter("subset = 'train'").agg(avg("metacritic")).scalar()
    return (
        predictions.filter("subset = 'test'")
        .withColumn("train_mean", train_mean)
        .selectExpr(
            "count(*) AS test_games",
            "sqrt(avg(pow(predicted - metacritic, 2))) AS model_rmse",
            "sqrt(avg(pow(train_mean - metacritic, 2))) AS train_mean_rmse",
        )
    )


def estimate_genre(games: DataFrame) -> DataFrame:
    """Predict a genre for each game with a description, using naive Bayes on name and description.

    A game is a training example for each of its ``known_genres``. Complement naive Bayes corrects
    for class imbalance (Rennie et al., 2003). The model is a weight table joined on word, so
    vocabulary size and genre count are unbounded. The prediction is a genre that co-occurred with
    one of the game's words in training, falling back to the most common genre.
    """
    tokenized = stage(
        games.filter(~lacks_description("description"))
        .withColumn("known_genres", split_names("genres"))
        .select(
            "id",
            _assign_split(size("known_genres") > 0, "unlabelled").alias("subset"),
            "known_genres",
            array_distinct(words(concat_ws(" ", "name", "description"))).alias("words"),
        )
    )
    tokens = tokenized.selectExpr(
        "id", "size(words) AS length", "explode(words) AS word"
    )
    scores = (
        join_aggregate(
            tokens, _word_genre_weights(tokenized.filter("subset = 'train'")), "word"
        )
        .repartition("id")
        .select("id", "length", inline("evidence"))
        .groupBy("id", "genre")
        # Round off floating-point noise from the nondeterministic summation order.
        .agg(
            F.round(F.sum("lift") + F.max(expr("length * per_word")), 9).alias("score")
        )
    )
    top_genres = keep_first(scores, ["id"], [desc("score"), "genre"])
    predicted = coalesce("genre", _most_common_genre(tokenized)).alias(
        "predicted_genre"
    )
    return tokenized.join(top_genres, "id", "left").select(
        "id", "subset", "known_genres", predicted
    )


def genre_hit_rates(predictions: DataFrame) -> DataFrame:
    """Compute how often the model and a majority-class baseline hit one of a test game's genres."""
    return (
        predictions.filter("subset = 'test'")
        .withColumn("commonest", _most_common_genre(predictions))
        .selectExpr(
            "count(*) AS test_games",
            "avg(int(array_contains(known_genres, predicted_genre))) AS model_hit_rate",
            "avg(int(array_contains(known_genres, commonest))) AS commonest_genre_hit_rate",
        )
    )


def _assign_split(has_label: Column, unlabelled_split: str) -> Column:
    is_holdout = col("id") % HOLDOUT_MODULUS == 0
    return (
        when(~has_label, unlabelled_split).when(is_holdout, "test").otherwise("train")
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _with_score_features(games: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Numeric features are zero-filled, with missing indicators."""
    rating = valid_rating()
    log_hours = ln(valid_playtime())
    year = _clamp(year_number("yearreleased"), *PLAUSIBLE_YEARS)
    numeric_features = {
        "rating": rating,
        "hours": log_hours,
        "hours_if_unrated": when(rating.isNull(), log_hours),
        "year": year - PLAUSIBLE_YEARS[0],
    }
    inputs = {
        f"{name}_value": zeroifnull(value) for name, value in numeric_features.items()
    }
    inputs |= {
        f"{name}_missing": value.isNull() for name, value in numeric_features.items()
    }
    labels = concat(split_names("genres"), split_names("platforms"))
    hasher = HashingTF(
        inputCol="labels", outputCol="label_flags", numFeatures=LABEL_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=[*inputs, "label_flags"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(games.withColumns(inputs | {"labels": labels}))
    )


def _word_genre_weights(train: DataFrame) -> DataFrame:
    """Compute the weights of each ``word`` for the genres it co-occurs with.

    A genre's score is the negative log-likelihood of the words under all other genres. It splits
    into a word-independent ``per_word`` term and a ``lift`` that is zero for unseen pairs.
    """
    counts = stage(
        train.select("words", explode("known_genres").alias("genre"))
        .select("genre", explode("words").alias("word"))
        .groupBy("genre", "word")
        .count()
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    genre_totals = counts.groupBy("genre").agg(F.sum("count").alias("of_genre"))
    smoothed_total = word_totals.agg(F.sum(col("of_word") + 1)).scalar()
    weights = struct(
        "genre",
        expr("ln((of_word + 1) / (of_word - count + 1)) AS lift"),
        expr("log1p(-of_genre / total) AS per_word"),
    )
    return (
        join_aggregate(
            counts, genre_totals.withColumn("total", smoothed_total), "genre"
        )
        .join(word_totals, "word")
        .groupBy("word")
        .agg(collect_list(weights).alias("evidence"))
    )


def _most_common_genre(games: DataFrame) -> Column:
    train_genres = games.filter("subset = 'train'").select(
        explode("known_genres").alias("genre")
    )
    ranked = train_genres.groupBy("genre").count().orderBy(desc("count"), "genre")
    return ranked.limit(1).select("genre").scalar()
