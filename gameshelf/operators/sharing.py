"""Deduplicate lookups across runs in the same period, so each game is requested only once.

Sections overlap, and a featured game appears on every page. The earliest-started run that lists a
game is its *leader*. Only the leader sends the request; the other runs get a copy of its response.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, min_by, struct, unix_seconds

from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.lookups import latest_responses
from gameshelf.schemas import RUN_ORDER


def with_leaders(lookups: DataFrame, hours: int) -> DataFrame:
    """Add each lookup's ``leader``, per tumbling window of ``hours`` aligned to the Unix epoch."""
    if hours < 1:
        raise ValueError("a period must last an hour or more")
    bucketed = lookups.withColumn(
        "period", floor(unix_seconds("started_at") / (3600 * hours))
    )
    leaders = bucketed.groupBy("period", "request_id").agg(
        min_by("run_id", struct(*RUN_ORDER)).alias("leader")
    )
    return join_aggregate(bucketed, leaders, "period", "request_id").drop("period")


def copy_leader_responses(followers: DataFrame, responses: DataFrame) -> DataFrame:
    """Copy leaders' successful responses to followers that lack one. Copies have a null ``url``."""
    key = ["run_id", "request_id"]
    successes = responses.filter("succeeded")
    pending = followers.select(*key, "leader").join(successes, key, "left_anti")
    leader_responses = latest_responses(successes).withColumnRenamed("run_id", "leader")
    copies = join_aggregate(pending, leader_responses, "leader", "request_id")
    return copies.withColumn("url", lit(None).cast("string"))
