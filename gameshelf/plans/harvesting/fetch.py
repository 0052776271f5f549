"""Fetch listing pages and game details in parallel, and land every raw response.

Responses are written to ``page_responses`` and ``detail_responses`` in ``out_dir``. A job restarted
with the same directory first recovers the responses left in ``journal`` by an interrupted job, then
requests only what is still missing. Stored URLs never contain the access key: the live service's
client adds it to each request at send time.
"""

import logging
import os
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    zeroifnull,
)

from gameshelf.functions.urls import detail_url, page_url
from gameshelf.operators import listing, sharing
from gameshelf.operators.listing import LAST_PAGE
from gameshelf.operators.lookups import latest_responses, parse_details
from gameshelf.schemas import DETAIL_RESPONSES, HARVEST_RUNS, PAGE_RESPONSES, to_ddl
from gameshelf.scratch import checkpoint, output_folder, stage
from gameshelf.sources import folders, journal
from gameshelf.sources.http_client import HttpClient
from gameshelf.sources.landing import ResponseLog
from gameshelf.sources.service import (
    RESPONSE_COLUMNS,
    MAX_WAIT_SECONDS,
    MAX_CONSECUTIVE_FAILURES,
    LiveService,
    RecordedPages,
    RecordedService,
    Service,
)
from gameshelf.sources.tables import read_table, table_path

ACCESS_KEY_VARIABLE = "GAMESHELF_ACCESS_KEY"

# Responses are classified on write, so a restart does not need to read their bodies.
LANDED_PAGES = PAGE_RESPONSES | {
    "url": "STRING",
    "verdict": "STRING",
    "game_ids": "ARRAY<BIGINT>",
}
LANDED_DETAILS = DETAIL_RESPONSES | {"url": "STRING", "succeeded": "BOOLEAN"}

PAGE_KEY = ["run_id", "page"]
DETAIL_KEY = ["run_id", "request_id"]

log = logging.getLogger(__name__)


def add_run(
    spark: SparkSession,
    data_dir: str,
    base_url: str,
    first_page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """Append a new run's settings to ``harvest_runs`` and return all runs."""
    path = table_path(data_dir, "harvest_runs")
    max_run_id = None
    if folders.exists(spark, path):
        (max_run_id,) = (
            read_table(spark, data_dir, "harvest_runs").agg(F.max("run_id")).first()
        )
    settings = (
        (max_run_id or 0) + 1,
        base_url,
        first_page,
        page_size,
        datetime.now(UTC),
    )
    spark.createDataFrame([settings], to_ddl(HARVEST_RUNS)).coalesce(1).write.parquet(
        path, "append"
    )
    return read_table(spark, data_dir, "harvest_runs")


def fetch_listing_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Fetch each run's pages and return them, up to and including the page that ends pagination.

    Without a ``service``, the responses recorded in ``data_dir`` are replayed and no connection is
    opened.
    """
    runs = read_table(spark, data_dir, "harvest_runs")
    service = service or RecordedPages(read_table(spark, data_dir, "page_responses"))
    reached_pages = land_pages(runs, service, output_folder(spark, out_dir), last_page)
    return reached_pages.select("run_id", "page", "url", "status", "body")


def fetch_game_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Fetch the details of every listed game, deduplicating requests within each run.

    Without a ``service``, the responses recorded in ``data_dir`` are replayed and no connection is
    opened.
    """
    responses = _fetch_details(spark, data_dir, out_dir, service, last_page)
    return responses.select(*DETAIL_KEY, "occurrences", "url", "status", "body")


def fetch_shared_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    last_page: int = LAST_PAGE,
    share_hours: int = 24,
) -> DataFrame:
    """Fetch each listed game once for all runs that start on the same day, to save request quota.

    The earliest of those runs (the leader) sends the request. Its response is copied to the others
    as ``shared``, so the harvest jobs need no changes. If it fails, each follower sends its own
    request, so sharing never causes a run to miss a game. ``share_hours`` overrides the one-day
    window, which bounds how stale a copy can be. Without a ``service``, the responses recorded in
    ``data_dir`` are replayed.
    """
    responses = _fetch_details(
        spark, data_dir, out_dir, service, last_page, share_hours
    )
    return responses.select(*DETAIL_KEY, "shared", "status", "body")


def _fetch_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    service: Service | None,
    last_page: int,
    share_hours: int | None = None,
) -> DataFrame:
    runs = read_table(spark, data_dir, "harvest_runs")
    reached_pages = listing.get_reached_pages(
        runs, read_table(spark, data_dir, "page_responses"), last_page
    )
    service = service or RecordedService(
        read_table(spark, data_dir, "detail_responses"), DETAIL_KEY
    )
    return land_details(
        reached_pages, service, output_folder(spark, out_dir), share_hours
    )


def harvest_live_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: HttpClient | None = None,
    requests_per_second: float = 5.0,
    connections: int = 8,
    max_requests: int | None = None,
    last_page: int = LAST_PAGE,
    share_hours: int | None = None,
    patience: int = MAX_CONSECUTIVE_FAILURES,
    max_wait: float = MAX_WAIT_SECONDS,
    quota_hours: int | None = None,
) -> DataFrame:
    """Fetch all runs' pages and details from the live service, and return each run's progress.

    ``client`` holds the access key, timeout and retry settings. If it is omitted, the key is read
    from the ``GAMESHELF_ACCESS_KEY`` environment variable. With no key this is a dry run: nothing
    is sent, and the result shows what has landed so far and what would be requested next.

    Every attempt is landed, including retries. The job stops after ``max_requests`` attempts, if
    set, and the next job resumes from there. A run whose next page was not requested, because of a
    missing key or exhausted quota, has the ``outcome`` 'not_requested'. Received responses survive
    task failures and job interruptions, and a backoff requested by the service persists across
    restarts.

    With ``quota_hours``, ``max_requests`` applies to a rolling window of that length and includes
    requests sent by earlier jobs with the same ``out_dir``. This keeps scheduled or repeatedly
    restarted jobs within a daily or monthly quota.

    If a host is down or rejects the key, each connection gives up after ``patience`` consecutive
    failed attempts. The job also does not wait for a backoff longer than ``max_wait`` seconds. In
    both cases, unsent requests remain pending for the next job.

    With ``share_hours``, runs share their lookups as in ``fetch_shared_details``.
    """
    if quota_hours is not None and (max_requests is None or quota_hours < 1):
        raise ValueError("a quota period needs max_requests, and at least one hour")
    runs = read_table(spark, data_dir, "harvest_runs")
    out_dir = output_folder(spark, out_dir)
    if client is None and os.environ.get(ACCESS_KEY_VARIABLE):
        client = HttpClient(os.environ[ACCESS_KEY_VARIABLE])
    if client is None:
        log.warning("%s is not set, so no request is sent", ACCESS_KEY_VARIABLE)
    else:
        if quota_hours:
            max_requests = max(
                max_requests - _count_recent_attempts(spark, out_dir, quota_hours), 0
            )
            log.info("%d requests of the quota are left", max_requests)
        service = LiveService(
            client,
            requests_per_second,
            connections,
            requests_left=max_requests,
            pause_dir=f"{out_dir}/journal/pauses",
            patience=patience,
            max_wait=max_wait,
        )
        land_details(
            land_pages(runs, service, out_dir, last_page), service, out_dir, share_hours
        )
    return _progress(runs, out_dir, last_page)


def land_pages(
    runs: DataFrame, service: Service, out_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Fetch and land each run's missing pages, and return the pages reached so far.

    A run's final page is not known in advance, so pages are prefetched in batches that double in
    size. A run makes at most about twice the requests it needs, in a small number of batches.
    """
    page_log, journal_dir = _recover_pages(runs.sparkSession, out_dir)

    def get_reached_pages(selected_runs: DataFrame) -> DataFrame:
        return listing.take_until_stop(selected_runs, page_log.read(), last_page)

    def get_unfinished_runs(selected_runs: DataFrame) -> DataFrame:
        resume_points = listing.resume_points(
            selected_runs, get_reached_pages(selected_runs), last_page
        )
        return listing.runs_to_resume(selected_runs, resume_points)

    pending_runs = get_unfinished_runs(runs)
    batch_size = service.pages_ahead
    while True:
        batch_end = least(col("first_page") + (batch_size - 1), lit(last_page))
        batch = pending_runs.withColumn("wave_end", batch_end)
        candidates = batch.withColumn(
            "page", explode(sequence("first_page", "wave_end"))
        )
        candidates = candidates.withColumn(
            "url", page_url("base_url", "page", "page_size")
        )
        requests = _pending_requests(
            candidates, page_log.read(), PAGE_KEY, "verdict = 'good'"
        )
        for responses in service.answer(requests, journal_dir):
            page_log.land(listing.classify_pages(responses))
        runs_with_pages_left = batch.filter(col("wave_end") < last_page)
        if runs_with_pages_left.isEmpty():
            return get_reached_pages(runs)
        pending_runs = stage(
            get_unfinished_runs(runs_with_pages_left).filter("first_page > wave_end")
        )
        batch_size *= 2


def land_details(
    reached_pages: DataFrame,
    service: Service,
    out_dir: str,
    share_hours: int | None = None,
) -> DataFrame:
    """Fetch and land missing details for the given pages; return each lookup's latest response."""
    detail_log, journal_dir = _recover_details(reached_pages.sparkSession, out_dir)

    def fetch_pending(candidates: DataFrame) -> None:
        requests = _pending_requests(
            candidates, detail_log.read(), DETAIL_KEY, "succeeded"
        )
        for responses in service.answer(requests, journal_dir):
            detail_log.land(_classify_details(responses))

    lookups = checkpoint(_build_lookups(reached_pages))
    if share_hours is None:
        fetch_pending(lookups)
    else:
        lookups_with_leaders = stage(sharing.with_leaders(lookups, share_hours))
        fetch_pending(lookups_with_leaders.filter("run_id = leader"))
        followers = lookups_with_leaders.filter("run_id != leader")
        detail_log.land(sharing.copy_leader_responses(followers, detail_log.read()))
        fetch_pending(followers)
    latest = latest_responses(
        detail_log.read().withColumn("shared", isnull("url")).drop("url")
    )
    return lookups.join(latest, DETAIL_KEY)


def _classify_details(responses: DataFrame) -> DataFrame:
    return parse_details(responses, []).withColumn("succeeded", isnull("failure"))


def _recover_pages(spark: SparkSession, out_dir: str) -> tuple[ResponseLog, str]:
    """Replay interrupted jobs' journal into the page log; return the log and journal directory."""
    page_log = _page_log(spark, out_dir)
    journal_dir = f"{out_dir}/journal/pages"
    for responses in _unlanded_attempts(spark, journal_dir, page_log, PAGE_KEY):
        page_log.land(listing.classify_pages(responses))
    return page_log, journal_dir


def _recover_details(spark: SparkSession, out_dir: str) -> tuple[ResponseLog, str]:
    """Like ``_recover_pages``, but for detail responses."""
    detail_log = _detail_log(spark, out_dir)
    journal_dir = f"{out_dir}/journal/details"
    for responses in _unlanded_attempts(spark, journal_dir, detail_log, DETAIL_KEY):
        detail_log.land(_classify_details(responses))
    return detail_log, journal_dir


def _count_recent_attempts(spark: SparkSession, out_dir: str, hours: int) -> int:
    """Count attempts in the last ``hours``, excluding shared copies (no URL, no quota used)."""
    since = datetime.now(UTC) - timedelta(hours=hours)
    uses_quota = isnotnull("url") & (col("fetched_at") > since)
    logs = (
        recover(spark, out_dir)[0] for recover in (_recover_pages, _recover_details)
    )
    return sum(response_log.read().filter(uses_quota).count() for response_log in logs)


def _unlanded_attempts(
    spark: SparkSession,
    journal_dir: str,
    response_log: ResponseLog,
    key_cols: list[str],
) -> Iterator[DataFrame]:
    """Yield journaled attempts missing from the response log, matched on key and fetch time."""
    column_types = LANDED_PAGES | LANDED_DETAILS
    schema = {
        name: column_types[name] for name in (*key_cols, "url")
    } | RESPONSE_COLUMNS
    for attempts in journal.recover_attempts(spark, journal_dir, schema):
        yield attempts.join(response_log.read(), [*key_cols, "fetched_at"], "left_anti")


def _pending_requests(
    candidates: DataFrame, landed: DataFrame, key_cols: list[str], success_expr: str
) -> DataFrame:
    """Return the requests that have no successful response yet.

    The previous attempt count comes first, so persistent failures cannot exhaust every quota.
    """
    history = landed.groupBy(*key_cols).agg(
        count("*").alias("tries"), expr(f"bool_or({success_expr})").alias("done")
    )
    pending = candidates.join(history, key_cols, "left").filter("done IS NOT TRUE")
    return pending.select(zeroifnull("tries").alias("tries"), *key_cols, "url")


def _build_lookups(reached_pages: DataFrame) -> DataFrame:
    url = detail_url("base_url", "request_id").alias("url")
    return (
        listing.explode_ids(reached_pages)
        .filter(isnotnull("game_id"))
        .groupBy("run_id", "started_at", col("game_id").alias("request_id"), "base_url")
        .agg(count("*").alias("occurrences"))
        .select(*DETAIL_KEY, "started_at", "occurrences", url)
    )


def _progress(runs: DataFrame, out_dir: str, last_page: int) -> DataFrame:
    spark = runs.sparkSession
    reached_pages = listing.take_until_stop(
        runs, _page_log(spark, out_dir).read(), last_page
    )
    successful_details = _detail_log(spark, out_dir).read().filter("succeeded")
    lookup_counts = (
        _build_lookups(reached_pages)
        .join(successful_details.select(*DETAIL_KEY, "response_id"), DETAIL_KEY, "left")
        .groupBy("run_id")
        .agg(
            count("response_id").alias("details_landed"),
            count_if(isnull("response_id")).alias("details_pending"),
        )
    )
    return (
        listing.resume_points(runs, reached_pages, last_page)
        .join(runs, "run_id")
        .join(lookup_counts, "run_id", "left")
        .select(
            "run_id",
            # Requests that get no response are landed too, so a missing page was never requested.
            expr("if(outcome = 'missing', 'not_requested', outcome) AS outcome"),
            "good_pages",
            zeroifnull("details_landed").alias("details_landed"),
            zeroifnull("details_pending").alias("details_pending"),
            page_url("base_url", "resume_page", "page_size").alias("next_page_url"),
        )
    )


def _page_log(spark: SparkSession, out_dir: str) -> ResponseLog:
    return ResponseLog(spark, table_path(out_dir, "page_responses"), LANDED_PAGES)


def _detail_log(spark: SparkSession, out_dir: str) -> ResponseLog:
    return ResponseLog(spark, table_path(out_dir, "detail_responses"), LANDED_DETAILS)
