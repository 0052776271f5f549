"""Maintain and analyze the detail response log."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import detail_log
from gameshelf.scratch import output_folder
from gameshelf.sources.catalog import read_games
from gameshelf.sources.tables import read_table, save_table


def detail_retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the games whose detail requests never succeeded to ``retry_queue``.

    A success in any run removes a game from the queue. The attempt count, run count and last
    status help distinguish a transient outage from a deleted game.
    """
    queue = detail_log.retry_queue(read_table(spark, data_dir, "detail_responses"))
    return save_table(queue, f"{output_folder(spark, out_dir)}/retry_queue")


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success rates by failure status and delay, to tune the client's retry policy.

    A retry is the next response for the same game and run after one that returned no record,
    so a ``failed_status`` of 200 means an unparseable body. Retries are grouped by failed
    status and ``min_wait``, the delay bucket in seconds.
    """
    return detail_log.retry_success_rates(
        read_table(spark, data_dir, "detail_responses")
    )


def lookup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests each run could avoid by skipping duplicate lookups and stored games.

    Each lookup is classified as ``after_arrival`` (the run already had the record),
    ``already_stored`` (a load would ignore the game) or ``needed``.
    """
    responses = read_table(spark, data_dir, "detail_responses")
    return detail_log.count_avoidable_lookups(responses, read_games(spark, data_dir))


def compact_detail_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the log to the responses that harvests use, as ``compacted`` partitioned by day.

    Keeps the latest response per run and game, even if it is a failure. ``attempts`` and
    ``landed_rows`` hold the response and row counts before compaction.
    """
    compacted = detail_log.compact(read_table(spark, data_dir, "detail_responses"))
    return save_table(
        compacted, f"{output_folder(spark, out_dir)}/compacted", ["fetched_on"]
    )


def game_score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each game's scores to ``score_history``.

    A new version starts whenever a successful lookup returns a different rating or critic score
    than the previous one. The current version has a null ``valid_to``.
    """
    history = detail_log.score_history(read_table(spark, data_dir, "detail_responses"))
    return save_table(history, f"{output_folder(spark, out_dir)}/score_history")


def resolve_moved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the redirects of merged games to their current ids, and flag cycles.

    A game is redirected if its latest response with an id differs from the requested id. Each row
    has the next id, the final id and the hop count, or is flagged ``endless`` for a cycle.
    """
    return detail_log.resolve_redirected_ids(
        read_table(spark, data_dir, "detail_responses")
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and types in the API's records, and when each was first and last seen.

    Returns one row per top-level key and JSON type, with its share of all successful responses.
    A key with several rows has an inconsistent type that consumers can't rely on.
    """
    return detail_log.schema_drift(read_table(spark, data_dir, "detail_responses"))


def approx_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct games looked up.

    Days are in UTC, and failed lookups are included. The standard error is about 1%.
    """
    return detail_log.distinct_games_by_day(
        read_table(spark, data_dir, "detail_responses")
    )


def approx_most_fetched(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the games that make up at least ``share`` of the log and are worth caching.

    Counts are approximate. Games above half of that share may also be included.
    """
    return detail_log.most_fetched_games(
        read_table(spark, data_dir, "detail_responses"), share
    )
