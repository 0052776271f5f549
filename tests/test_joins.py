"""Tests for joins on skewed data."""

import random
from datetime import timedelta

from gameshelf.operators.joins import join_aggregate, asof_join_forward
from tests.helpers import (
    timestamp_at,
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
)


def test_asof_join_forward_matches_first_event_within_tolerance(spark):
    rng = random.Random(7)
    rows = [
        (n, rng.choice([None, 1, 1, 2, 3]), timestamp_at(rng.randrange(200)))
        for n in range(300)
    ]
    events = [
        (rng.choice([1, 1, 2]), timestamp_at(rng.randrange(200)), n) for n in range(60)
    ]
    tolerance = timedelta(seconds=7)

    def find_first_event_id(key, row_time):
        candidates = [
            (time, n)
            for k, time, n in events
            if k == key and row_time <= time <= row_time + tolerance
        ]
        return min(candidates, default=(None, None))[1]

    joined_df = asof_join_forward(
        spark.createDataFrame(rows, "row INT, key INT, asked TIMESTAMP"),
        spark.createDataFrame(events * 2, "key INT, time TIMESTAMP, serial INT"),
        key=["key"],
        row_time="asked",
        row_id=["row"],
        event_time="time",
        event_id="serial",
        within=tolerance,
    )
    expected = [
        (row_id, find_first_event_id(key, row_time)) for row_id, key, row_time in rows
    ]
    assert collect_sorted_rows(joined_df, "row", "serial") == sort_rows(expected)


def test_join_aggregate_uses_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").max("load", "count")
    )
