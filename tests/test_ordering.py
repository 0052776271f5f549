"""Test sliced row numbering and running aggregates against built-in window functions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, spark_partition_id, struct

from gameshelf.operators.ordering import Ordered, with_next, with_row_number
from tests.helpers import timestamp_at, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    """Build events with a hot key on half the rows, a null key and microsecond timestamp ties."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, None, "", "a", 'é"', "z"]
    rows = [
        (
            rng.choice(groups),
            timestamp_at(rng.randrange(20) / 1e6),
            serial * 2**40 - 2**63,
            rng.choice([None, rng.randrange(-serial - 1, serial + 1)]),
        )
        for serial in range(300)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(
        rows, "team STRING, time TIMESTAMP, serial BIGINT, value BIGINT"
    )


@pytest.mark.parametrize("slices", [1, 2, 7, 40])
@pytest.mark.parametrize("within", [[], ["team"]])
def test_matches_window_functions_for_any_slice_count(events, within, slices):
    order_cols = ["time", "serial"]
    window = Window.partitionBy(*within).orderBy(*order_cols)
    expected_df = events.select(
        "*",
        row_number().over(window),
        F.max("value").over(window),
        lag(struct("value")).over(window),
    )
    ordered = Ordered.by(events, order_cols, within, slices)
    actual = (
        ordered.row_number("n")
        .running_max("peak", col("value"))
        .previous("before", "value")
    )
    assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected_df)


def test_skewed_group_is_spread_over_sorted_consecutive_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "if(id % 4 = 0, id, 0) AS team", "xxhash64(id) AS key"
    )
    numbered_df = with_row_number(df, "n", ["key"], within=["team"])
    rows = numbered_df.select("team", "n", spark_partition_id()).collect()
    assert rows == sorted(rows)
    assert max(Counter(partition for *_, partition in rows).values()) < 40_000 / 4


@pytest.mark.parametrize(
    ("count", "keys"), [(0, 1), (1, 1), (9_000, 9_000), (9_000, 3)]
)
def test_with_next_crosses_slices_and_wraps_around(spark, count, keys):
    rows = [(n * keys // count or None, f"{n:05}") for n in range(count)]
    df = spark.createDataFrame(rows[::-1], "key BIGINT, value STRING")
    result_df = with_next(df, "next", ["key"], "value").select("value", "next.value")
    values = [value for _, value in rows]
    assert sorted(map(tuple, result_df.collect())) == list(
        zip(values, values[1:] + values[:1])
    )
    assert "Broadcast" not in get_executed_plan(result_df)


def test_with_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), "n", ["id"]).collect() == []
