"""Response health metrics: hourly failure counts and bursts of failed lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    unix_micros,
)

from gameshelf.functions.times import to_microseconds, time_bucket_start, utc_hour

# Order matters: each response is assigned to the first matching category.
STATUS_CATEGORIES = {
    "succeeded": "status = 200",
    "throttled": "status = 429",
    "server_errors": "status BETWEEN 500 AND 599",
    "unanswered": "status IS NULL",
    "other_failures": "true",
}
HOUR_KEY = ("stage", "hour_start")
HOURLY_COUNTS = ("responses", *STATUS_CATEGORIES)

BURST_GAP = timedelta(seconds=10)
MIN_BURST_FAILURES = 5


def count_by_hour(responses: DataFrame) -> DataFrame:
    """Compute counts by status category and the failure rate per ``stage`` and UTC hour."""
    cases = " ".join(
        f"WHEN {condition} THEN '{category}'"
        for category, condition in STATUS_CATEGORIES.items()
    )
    return (
        responses.withColumn("kind", expr(f"CASE {cases} END"))
        .groupBy("stage", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            *(
                expr(f"count_if(kind = '{category}') AS {category}")
                for category in STATUS_CATEGORIES
            ),
        )
        .withColumn("failure_rate", expr("(responses - succeeded) / responses"))
    )


def failure_bursts(
    failures: DataFrame,
    gap: timedelta = BURST_GAP,
    min_failures: int = MIN_BURST_FAILURES,
) -> DataFrame:
    """Sessionize each run's failed lookups into bursts, splitting on pauses longer than ``gap``.

    Failures in the same time bucket of width ``gap`` always share a burst, so only buckets are
    sorted. A run's bucket count is bounded by its duration, regardless of its failure count.
    """
    bucketed = failures.withColumn("slot", time_bucket_start("fetched_at", gap))
    run_window = Window.partitionBy("run_id").orderBy("slot")
    elapsed_micros = unix_micros("first") - unix_micros(lag("last").over(run_window))
    bursts = (
        bucketed.groupBy("run_id", "slot")
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        .withColumn("starts_anew", elapsed_micros > to_microseconds(gap))
        .select(
            "run_id", "slot", count_if("starts_anew").over(run_window).alias("burst")
        )
    )
    return (
        bucketed.distinct()
        .groupBy("run_id", "slot", "request_id")
        .agg(
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            count("*").alias("failures"),
        )
        .join(bursts, ["run_id", "slot"])
        .groupBy("run_id", "burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("failures").alias("failures"),
            count_distinct("request_id").alias("games_hit"),
        )
        .filter(col("failures") >= min_failures)
        .drop("burst")
    )
