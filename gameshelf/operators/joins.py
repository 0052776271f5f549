"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct

from gameshelf.functions.times import to_microseconds
from gameshelf.operators.ordering import Ordered


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with a few rows per key, using null-safe key equality.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small, and otherwise splits the
    skewed partitions of ``df``. A plain join allows neither: AQE needs a shuffle between the
    aggregate and the join, and no downstream step may rely on the join's partitioning.
    """
    join_key = struct(*key).alias("_key")
    rebalanced = agg_df.select("*", join_key).drop(*key).hint("rebalance")
    return df.select("*", join_key).join(rebalanced, "_key", how).drop("_key")


def semi_join(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``. Either side may be skewed."""
    return join_aggregate(left, right.select(*key).distinct(), *key, how="left_semi")


def asof_join_forward(
    df: DataFrame,
    events: DataFrame,
    *,
    key: Sequence[str],
    row_time: str,
    row_id: Sequence[str],
    event_time: str,
    event_id: str,
    within: timedelta,
) -> DataFrame:
    """Join each row to the first event with its key at the same time or up to ``within`` later.

    Event columns are null for unmatched rows. The integer ``event_id`` breaks ties, and events
    with the same key and ``event_id`` are treated as duplicates.

    To avoid a range join, rows and event ids are unioned into one timeline, which is scanned in
    reverse, in slices. The remaining event columns are joined back afterwards.
    """
    # Bitwise NOT reverses the sort order of integers and, unlike negation, can't overflow.
    event_keys = events.selectExpr(
        *key, f"~unix_micros({event_time}) AS _time", f"~{event_id} AS _id"
    )
    timeline = (
        df.withColumn("_time", expr(f"~unix_micros({row_time})"))
        .unionByName(event_keys, allowMissingColumns=True)
        .withColumn("_is_row", isnull("_id"))
    )
    in_tolerance = f"_time - _next._time <= {to_microseconds(within)}"
    matched = (
        Ordered.by(timeline, ["_time", "_is_row", "_id", *row_id], within=key)
        .running_max("_next", expr("if(_is_row, NULL, struct(_time, _id))"))
        .rows.filter("_is_row")
        .select(
            *df.columns, expr(f"if({in_tolerance}, ~_next._id, NULL) AS {event_id}")
        )
    )
    return matched.join(
        events.dropDuplicates([*key, event_id]), [*key, event_id], "left"
    )
