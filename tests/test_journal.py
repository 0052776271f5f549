"""Tests for quotas, task failures, job recovery and shared cooldowns, using a fake transport."""

import json
import time
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gameshelf.plans.harvesting import fetch
from gameshelf.sources.http_client import HttpClient, HttpResponse
from gameshelf.sources.journal import Journal, SharedCooldown
from gameshelf.sources.landing import ResponseLog
from gameshelf.sources.service import LiveService, replay_and_fetch
from gameshelf.sources.task_files import resolve_uri
from tests.helpers import (
    SECTION_URL,
    collect_sorted_rows,
    run,
    read_table_output,
    write_tables,
)

# Dummy key for these tests, not a real credential.
ACCESS_KEY = "test-key"


def make_recording_client(log_dir, respond, **client_kwargs):
    """Build a client whose responses depend on the URL and its number of prior attempts.

    Returns the client and a function that counts the requests sent so far, per URL.
    """
    request_log = Path(log_dir, "requests.txt")
    request_log.touch()

    def count_requests():
        return Counter(request_log.read_text().split())

    def transport(url_with_key, timeout):
        url = url_with_key.removesuffix(f"key={ACCESS_KEY}")[:-1]
        prior_attempts = count_requests()[url]
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        return respond(url, prior_attempts)

    return (
        HttpClient(ACCESS_KEY, backoff=0, transport=transport, **client_kwargs),
        count_requests,
    )


def make_urls_df(spark, count):
    return spark.range(10, 10 + count, numPartitions=1).selectExpr(
        f"'{SECTION_URL}' || id AS url"
    )


def fetch_statuses(service, requests_df, work_dir):
    batches = service.answer(requests_df, f"{work_dir}/journal")
    return [
        row
        for batch_df in batches
        for row in collect_sorted_rows(batch_df, "url", "status")
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=6),
    st.none() | st.integers(0, 20),
    st.sets(st.integers(1, 20), max_size=3),
)
def test_journal_records_every_sent_request(
    tmp_path_factory, throttle_counts, quota, crash_points
):
    def respond(url, prior_attempts):
        if count_requests().total() in crash_points:
            raise KeyboardInterrupt("made-up loss of the task")
        return HttpResponse(
            429 if prior_attempts < throttle_counts[int(url)] else 200, url
        )

    work_dir = tmp_path_factory.mktemp("portion")
    client, count_requests = make_recording_client(work_dir, respond)
    requests, attempts = [
        {"turn": n, "url": str(n)} for n in range(len(throttle_counts))
    ], None
    while attempts is None:
        with suppress(KeyboardInterrupt):
            attempts = list(
                replay_and_fetch(
                    client, Journal(f"file:{work_dir}", 0), requests, quota
                )
            )

    assert Counter(attempt["url"] for attempt in attempts) == count_requests()
    assert quota is None or len(attempts) <= quota
    assert sum(attempt["is_first"] for attempt in attempts) == len(count_requests())
    successes = [
        attempt["body"] for attempt in attempts if attempt.get("status") == 200
    ]
    assert len(set(successes)) == len(successes)
    if len(attempts) != quota:
        assert set(successes) >= {
            str(n) for n, count in enumerate(throttle_counts) if count < 4
        }


@settings(deadline=None, database=None, max_examples=4, derandomize=True)
@given(st.integers(0, 30), st.integers(1, 5), st.integers(4, 12), st.integers(0, 3))
@example(quota=10, connections=4, batch_size=4, throttle_count=1)
@example(quota=25, connections=2, batch_size=12, throttle_count=3)
def test_service_returns_every_attempt(
    spark, tmp_path_factory, quota, connections, batch_size, throttle_count
):
    def respond(url, prior_attempts):
        is_throttled = prior_attempts < throttle_count and (
            throttle_count == 1 or int(url[-1]) % 2
        )
        return HttpResponse(429 if is_throttled else 200, "")

    work_dir = tmp_path_factory.mktemp("quota")
    client, count_requests = make_recording_client(work_dir, respond)
    service = LiveService(
        client, 1024, connections, quota, portion_seconds=batch_size / 1024
    )
    assert (
        Counter(
            url for url, _ in fetch_statuses(service, make_urls_df(spark, 10), work_dir)
        )
        == count_requests()
    )
    required_attempts = 10 + throttle_count * (10 if throttle_count == 1 else 5)
    assert (
        count_requests().total()
        == min(quota, required_attempts)
        == quota - service.requests_left
    )
    assert not list(work_dir.glob("journal/*"))


def test_task_retry_does_not_lose_or_duplicate_responses(spark, tmp_path):
    def respond(url, prior_attempts):
        if url.endswith("16") and not prior_attempts:
            raise RuntimeError("made-up loss of the task")
        return HttpResponse(200, "{}")

    client, count_requests = make_recording_client(tmp_path, respond)
    rows = fetch_statuses(
        LiveService(client, 1000, 2), make_urls_df(spark, 10), tmp_path
    )
    assert Counter(url for url, _ in rows) == count_requests()
    rows.remove((f"{SECTION_URL}16", None))
    assert rows == [(f"{SECTION_URL}{n}", 200) for n in range(10, 20)]


@pytest.mark.parametrize(("stage", "landed_first"), [("detail", False), ("page", True)])
def test_restart_recovers_responses_from_interrupted_job(
    spark, tmp_path, stage, landed_first
):
    data_dir = write_tables(tmp_path / "data", harvest_runs=[run(1)])
    out_dir = f"{tmp_path}/out"
    client, count_requests = make_recording_client(
        tmp_path, lambda *_: HttpResponse(200, '{"results": [{"id": 7}, {"id": 8}]}')
    )
    original_land = ResponseLog.land

    def land_or_fail(response_log, batch_df):
        should_fail = ("page" in batch_df.columns) == (stage == "page")
        if landed_first or not should_fail:
            original_land(response_log, batch_df)
        if should_fail:
            raise InterruptedError("made-up stop")

    def run_harvest():
        fetch.harvest_live_service(
            spark, data_dir, out_dir, client, 1000, 2, last_page=1
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResponseLog, "land", land_or_fail)
        run_harvest()
    run_harvest()
    log_paths = (f"{out_dir}/{name}_responses.parquet" for name in ("page", "detail"))
    assert (
        Counter(url for path in log_paths for (url,) in read_table_output(path, "url"))
        == count_requests()
    )
    assert list(count_requests().values()) == [1, 1, 1]


def test_throttling_on_one_connection_pauses_all_connections(spark, tmp_path):
    def respond(url, prior_attempts):
        if url.endswith("10") and not prior_attempts:
            return HttpResponse(429, "", retry_after=2)
        # Delay the other connection's first response until the cooldown has been written.
        for _ in range(600 if url.endswith("11") else 0):
            if not any(
                file.stat().st_size for file in Path(tmp_path, "pauses").iterdir()
            ):
                time.sleep(0.05)
        return HttpResponse(200, "{}")

    service = LiveService(
        make_recording_client(tmp_path, respond)[0],
        1000,
        2,
        pause_dir=f"{tmp_path}/pauses",
    )
    (batch_df,) = service.answer(make_urls_df(spark, 4), f"{tmp_path}/journal")
    fetch_times = {
        (url[-2:], status): ts
        for url, status, ts in collect_sorted_rows(
            batch_df, "url", "status", "fetched_at"
        )
    }
    assert (fetch_times["13", 200] - fetch_times["10", 429]).total_seconds() > 1.5


def test_cooldown_persists_across_jobs_and_is_never_shortened(tmp_path):
    def make_cooldown(connection_id):
        return SharedCooldown(f"file:{tmp_path}/pauses", connection_id)

    make_cooldown(0).extend(time.time() + 900)
    make_cooldown(0).extend(time.time() + 5)
    make_cooldown(1).extend(time.time() + 60)
    (tmp_path / "pauses" / "2").touch()
    sleeps = []
    client, _ = make_recording_client(
        tmp_path,
        lambda *_: HttpResponse(200, ""),
        pause=make_cooldown(3),
        sleep=sleeps.append,
    )
    next(client.tries(SECTION_URL))
    assert sleeps == [pytest.approx(900, abs=5)]


def test_journal_detects_truncated_entries_and_concurrent_writers(tmp_path):
    journal = Journal(f"file:{tmp_path}", 0)
    journal.note_sent({"turn": 0})
    # Truncate the entry to simulate a machine crashing mid-write.
    (tmp_path / "0" / "1.answered").write_text(
        json.dumps({"turn": 0, "status": 200})[:-3]
    )
    second_writer = Journal(f"file:{tmp_path}", 0)
    assert list(second_writer.entries()) == [{"turn": 0}]
    second_writer.note_sent({"turn": 0})
    with pytest.raises(RuntimeError, match="taken its journal over"):
        journal.note_sent({"turn": 2})


def test_all_page_responses_are_logged_when_quota_runs_out(spark, tmp_path, out_dir):
    runs = [run(run_id, base_url=f"{SECTION_URL}{run_id}/") for run_id in range(10)]
    client, count_requests = make_recording_client(
        tmp_path,
        lambda url, prior_attempts: HttpResponse(200 if prior_attempts else 429, "{}"),
    )
    service = LiveService(client, 1024, 4, 10, portion_seconds=4 / 1024)
    fetch.fetch_listing_pages(
        spark, write_tables(tmp_path, harvest_runs=runs), out_dir, service, 1
    )
    landed_rows = read_table_output(f"{out_dir}/page_responses.parquet", "url")
    assert (
        Counter(url for (url,) in landed_rows) == count_requests()
        and len(landed_rows) == 10
    )


def test_resolve_uri_resolves_paths_against_base_uri():
    uris = [
        resolve_uri("hdfs://host:9/in", path)
        for path in ("a/b", "/a", "s3a://bucket/a")
    ]
    assert uris == ["hdfs://host:9/in/a/b", "hdfs://host:9/a", "s3a://bucket/a"]
