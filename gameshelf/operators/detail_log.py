"""Cross-run analytics over the detail response log.

The log is the largest table and can be heavily skewed towards a single game. Every operator here
pre-aggregates rows map-side before shuffling by game.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bool_and,
    col,
    count,
    count_distinct,
    equal_null,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from gameshelf.functions.evaluation import evaluate_once
from gameshelf.functions.json_text import member_types
from gameshelf.functions.numbers import json_integer
from gameshelf.functions.records import typed_fields
from gameshelf.functions.times import utc_date
from gameshelf.operators.graphs import resolve_link_chains
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.listing import STATUS_IS_OK
from gameshelf.operators.lookups import (
    latest_responses,
    parse_details,
    successful_responses,
)
from gameshelf.operators.ordering import Ordered
from gameshelf.operators.picking import keep_last
from gameshelf.schemas import RESPONSE_ORDER
from gameshelf.scratch import checkpoint

SCORE_COLUMNS = ("rating", "metacritic")

# Inclusive lower bounds, in seconds, of the buckets that group retries by wait time.
RETRY_WAITS = (0, 1, 4, 16, 64)

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# Frequency sketches are merged in this many groups before the final merge.
SKETCH_MERGE_PARTITIONS = 256


def retry_queue(responses: DataFrame) -> DataFrame:
    """Return the requested games that have no successful detail response in any run."""
    outcomes = parse_details(responses, []).select(
        "request_id",
        "run_id",
        *RESPONSE_ORDER,
        "status",
        isnull("failure").alias("succeeded"),
    )
    # Null for successes, so they deduplicate to one row per game; only failures must stay distinct.
    failed_attempt = when(
        ~col("succeeded"), struct(*RESPONSE_ORDER, "run_id", "status")
    )
    return (
        outcomes.select("request_id", failed_attempt.alias("attempt"))
        .distinct()
        .groupBy("request_id")
        .agg(
            bool_and(isnotnull("attempt")).alias("never_arrived"),
            count("*").alias("attempts"),
            count_distinct("attempt.run_id").alias("runs"),
            F.min("attempt.fetched_at").alias("first_fetched_at"),
            F.max("attempt").alias("last"),
        )
        .filter("never_arrived")
        .selectExpr(
            "request_id",
            "attempts",
            "runs",
            "first_fetched_at",
            "last.fetched_at AS last_fetched_at",
            "last.run_id AS last_run_id",
            "last.status AS last_status",
        )
    )


def retry_success_rates(responses: DataFrame) -> DataFrame:
    """Compute retry success rates by the preceding failure's status and the wait time bucket."""
    attempts = checkpoint(
        parse_details(responses, []).drop("body", "detail").distinct()
    )
    wait_us = "unix_micros(fetched_at) - unix_micros(before.fetched_at)"
    bucket = f"array_max(filter(array{RETRY_WAITS}, seconds -> seconds * 1000000L <= {wait_us}))"
    return (
        Ordered.by(attempts, RESPONSE_ORDER, within=["run_id", "request_id"])
        .previous("before", "status", "failure", "fetched_at")
        .rows.filter("before.failure IS NOT NULL")
        .groupBy(
            col("before.status").alias("failed_status"), expr(f"{bucket} AS min_wait")
        )
        .agg(
            count("*").alias("retries"), expr("count_if(failure IS NULL) AS succeeded")
        )
        .withColumn("success_rate", expr("succeeded / retries"))
    )


def count_avoidable_lookups(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Count each run's lookups by category: repeated after a success, already stored, or needed."""
    lookup_key = ["run_id", "request_id"]
    attempts = checkpoint(
        parse_details(responses, [])
        .select(*lookup_key, struct(*RESPONSE_ORDER).alias("moment"), "failure")
        .distinct()
    )
    first_successes = (
        attempts.filter("failure IS NULL")
        .groupBy(*lookup_key)
        .agg(expr("min(moment) arrival"))
    )
    return (
        join_aggregate(attempts, first_successes, *lookup_key, how="left")
        .groupBy(*lookup_key)
        .agg(
            count("*").alias("lookups"), expr("count_if(moment > arrival) AS repeated")
        )
        .join(
            games.selectExpr("id AS request_id", "true AS stored"), "request_id", "left"
        )
        .groupBy("run_id")
        .agg(
            F.sum("lookups").alias("lookups"),
            F.sum("repeated").alias("after_arrival"),
            expr("sum(if(stored, lookups - repeated, 0)) AS already_stored"),
        )
        .selectExpr("*", "lookups - after_arrival - already_stored AS needed")
    )


def compact(responses: DataFrame) -> DataFrame:
    """Deduplicate to the response a harvest uses per run and game, with attempt and row counts."""
    lookup_key = ["run_id", "request_id"]
    counts = responses.groupBy(*lookup_key).agg(
        count_distinct("response_id").alias("attempts"), count("*").alias("landed_rows")
    )
    return (
        latest_responses(responses)
        .join(counts, lookup_key)
        .select(
            *lookup_key,
            "response_id",
            "status",
            "fetched_at",
            utc_date("fetched_at").alias("fetched_on"),
            "body",
            "attempts",
            "landed_rows",
        )
    )


def score_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game's rating and Metacritic score."""
    scores = struct(*typed_fields("detail", SCORE_COLUMNS)).alias("scores")
    observations = checkpoint(
        successful_responses(responses, SCORE_COLUMNS)
        .select("request_id", *RESPONSE_ORDER, scores)
        .distinct()
    )
    has_changed = ~equal_null("scores", "before.scores")
    versions = (
        Ordered.by(observations, RESPONSE_ORDER, within=["request_id"])
        .previous("before", "scores")
        .running_sum("version", has_changed.cast("int"))
        .rows.groupBy("request_id", "version", "scores.rating", "scores.metacritic")
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("observations"))
    )
    versions = checkpoint(versions)
    end_times = versions.selectExpr(
        "request_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["request_id", "version"], "left").select(
        "request_id",
        "version",
        *SCORE_COLUMNS,
        "valid_from",
        "valid_to",
        "observations",
    )


def resolve_redirected_ids(responses: DataFrame) -> DataFrame:
    """Find games whose lookup returns a different id and resolve each redirect to its final id."""
    with_ids = (
        successful_responses(responses, ["id"])
        .withColumn("next", json_integer("detail.id"))
        .filter(isnotnull("next"))
    )
    redirects = keep_last(with_ids, ["request_id"], RESPONSE_ORDER).filter(
        "next != request_id"
    )
    return resolve_link_chains(
        redirects.selectExpr("request_id AS node", "next")
    ).selectExpr(
        "node AS request_id",
        "next AS next_id",
        "end AS final_id",
        "hops",
        "end IS NULL AS endless",
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report frequency and first/last seen times for each top-level key and JSON type."""
    # Most responses share one of a few schemas, so explode keys per schema, not per response.
    schemas = checkpoint(
        responses.filter(STATUS_IS_OK)
        .withColumn("types", evaluate_once(member_types("body")))
        .filter(isnotnull("types"))
        .groupBy(json_object_keys("body").alias("fields"), "types")
        .agg(
            count_distinct("response_id").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    deduplicated_members = F.filter(
        reverse(arrays_zip("fields", "types")),
        lambda member, index: array_position(reverse("fields"), member["fields"])
        == index + 1,
    )
    total = schemas.agg(F.sum("responses")).scalar()
    return (
        schemas.select("*", inline(deduplicated_members).alias("field", "json_type"))
        .groupBy("field", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("share", col("responses") / total)
        .select("field", "json_type", "responses", "share", "first_seen", "last_seen")
    )


def distinct_games_by_day(responses: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct games looked up, using one HLL sketch per day."""
    daily_sketches = responses.groupBy(utc_date("fetched_at").alias("fetched_on")).agg(
        count("*").alias("landed_rows"),
        hll_sketch_agg("request_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is only one row per day.
    window = Window.orderBy("fetched_on")
    return daily_sketches.select(
        "fetched_on",
        "landed_rows",
        hll_sketch_estimate("sketch").alias("games_that_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("games_so_far"),
    )


def most_fetched_games(responses: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all games with at least ``min_share`` of the rows, none below half that.

    Counts come from frequency sketches to avoid shuffling by id. A sketch that tracks
    ``12 / min_share`` ids has an error below ``min_share / 4`` times the row count.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        responses.withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(request_id, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no group; merging zero sketches fails.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= col("total") * (0.75 * min_share))
        .selectExpr("item AS request_id", "count AS estimated_rows")
    )
