"""Top-N selection and deduplication by key.

Spark applies a row number limit both before and after the shuffle. Each task therefore shuffles
only its local top rows per key, so no task receives all the rows of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def keep_top(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= count)


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire first row by ``order``."""
    return keep_top(df, key, order, 1, "_place").drop("_place")


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire last row by ``order``."""
    return keep_first(df, key, [desc(name) for name in order])
