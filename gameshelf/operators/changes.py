"""Detect changes in the catalog by comparing it with the digests of a previous snapshot.

A digest takes eight bytes per column of a game, so the previous values don't need to be stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, xxhash64

from gameshelf.schemas import GAMES

DIGESTS = {"id": "BIGINT", "digests": "ARRAY<BIGINT>"}

_VALUE_COLUMNS = [name for name in GAMES if name != "id"]


def compute_digests(games: DataFrame) -> DataFrame:
    """Return each game's id and a 64-bit hash per value column. Null and empty hash differently."""
    return games.select("id", _digests().alias("digests"))


def detect_changes(previous_digests: DataFrame, games: DataFrame) -> DataFrame:
    """Return the games whose digests differ from ``previous_digests``, with their current values.

    ``change`` is 'added', 'removed' or 'changed'. For changed games, ``changed_columns`` lists the
    columns that differ. Removed games retain only their id. If ``games`` is bucketed by id, at most
    the digests are shuffled.
    """
    joined_df = games.withColumn("now", _digests()).join(
        previous_digests.hint("merge"), "id", "full"
    )
    change_expr = (
        "if(digests IS NULL, 'added', if(now IS NULL, 'removed', 'changed')) AS change"
    )
    diff_exprs = (
        f"if(now[{i}] != digests[{i}], '{name}', NULL)"
        for i, name in enumerate(_VALUE_COLUMNS)
    )
    changed_columns_expr = (
        f"nullif(concat_ws(', ', {', '.join(diff_exprs)}), '') AS changed_columns"
    )
    return joined_df.filter("NOT now <=> digests").selectExpr(
        change_expr, changed_columns_expr, *GAMES
    )


def digests_after(previous_digests: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``changes`` to ``previous_digests``."""
    unchanged_df = previous_digests.join(
        changes.select("id").hint("merge"), "id", "left_anti"
    )
    return unchanged_df.unionByName(
        compute_digests(changes.filter("change != 'removed'"))
    )


def _digests() -> Column:
    return array(*map(xxhash64, _VALUE_COLUMNS))
