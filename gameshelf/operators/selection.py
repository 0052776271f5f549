"""Filter and number games for exports and searches."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from gameshelf.functions.catalog import split_names
from gameshelf.functions.text import ascii_lower, contains_term, count_term
from gameshelf.operators.ordering import with_row_number
from gameshelf.schemas import GAMES
from gameshelf.scratch import checkpoint


def filter_by_platform(games: DataFrame, platform: str | None) -> DataFrame:
    """Filter games by a substring of ``platforms``, ignoring ASCII case. None keeps all games."""
    return (
        games
        if platform is None
        else games.filter(contains_term(col("platforms"), platform))
    )


def number_games(games: DataFrame) -> DataFrame:
    """Number games in id order, with ``row_no`` as the first column."""
    return with_row_number(games, "row_no", ["id"]).select("row_no", *GAMES)


def number_per_platform(games: DataFrame) -> DataFrame:
    """Return one row per game and platform, numbered by id within each ``platform``."""
    platform = explode(split_names(ascii_lower(col("platforms"))))
    exploded = games.withColumn("platform", platform)
    numbered = with_row_number(exploded, "row_no", ["id"], within=["platform"])
    return numbered.select("platform", "row_no", *GAMES)


def search(games: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the games with every term in their name or description, by descending hit count."""
    if isinstance(terms, str) or not terms or not all(terms):
        raise ValueError("a search needs a list of one or more non-empty terms")
    name = col("name")
    description = col("description")
    conditions = (
        contains_term(name, term) | contains_term(description, term) for term in terms
    )
    hit_counts = (
        count_term(text, term) for term in terms for text in (name, description)
    )
    matches = checkpoint(
        games.filter(reduce(and_, conditions)).select(
            "id", "name", "platforms", "genres", reduce(add, hit_counts).alias("hits")
        )
    )
    ranked = with_row_number(
        matches.withColumn("rank", -col("hits")), "row_no", ["rank", "id"]
    )
    return ranked.select("row_no", *matches.columns)
