"""Tests for host outages, rejected API keys and long Retry-After delays, using a stub transport."""

import time
from collections import Counter

import pytest

from gameshelf.plans.harvesting.fetch import harvest_live_service
from gameshelf.sources.breaker import CircuitBreaker
from gameshelf.sources.http_client import HttpResponse
from gameshelf.sources.journal import Journal, SharedCooldown
from gameshelf.sources.service import LiveService, replay_and_fetch
from tests.helpers import (
    SECTION_URL,
    collect_sorted_rows,
    run,
    read_table_output,
    write_tables,
)
from tests.test_journal import fetch_statuses, make_recording_client, make_urls_df


@pytest.mark.parametrize(
    ("statuses", "admitted"),
    [
        ([401, 403, None], False),
        ([429, 500, 503], False),
        ([500, 500, 404, 500, 500], True),
    ],
)
def test_breaker_opens_per_host_only_after_consecutive_failures(statuses, admitted):
    breaker = CircuitBreaker(patience=3)
    for status in statuses:
        breaker.note("https://a.example/1", status)
        breaker.note("https://b.example/1", 200)
    assert breaker.admits("https://A.example/2") == admitted
    assert breaker.admits("https://b.example/2") and breaker.admits(
        "http://[no address"
    )


def test_task_retry_does_not_reset_failure_count(tmp_path):
    client, get_request_counts = make_recording_client(
        tmp_path, lambda *_: HttpResponse(401, "")
    )
    requests = [{"turn": index, "url": f"{SECTION_URL}{index}"} for index in range(5)]
    for _ in range(2):
        rows = list(
            replay_and_fetch(
                client,
                Journal(f"file:{tmp_path}", 0),
                requests,
                None,
                CircuitBreaker(2),
            )
        )
        assert [row.get("status") for row in rows] == [401, 401, None, None, None]
        assert (
            sum("put_off" in row for row in rows) == 3
            and get_request_counts().total() == 2
        )


def test_unavailable_host_gets_limited_attempts_and_does_not_block_others(
    spark, tmp_path
):
    client, get_request_counts = make_recording_client(
        tmp_path, lambda url, _: HttpResponse(503 if "down" in url else 200, "")
    )
    url_expr = "'https://' || if(id < 30, 'down', 'up') || '.example/' || id AS url"
    service = LiveService(client, 1024, 2, 100, portion_seconds=16 / 1024, patience=5)
    rows = fetch_statuses(service, spark.range(40).selectExpr(url_expr), tmp_path)
    assert Counter(url for url, _ in rows) == get_request_counts()
    assert Counter(status for _, status in rows) == {503: 2 * 5, 200: 10}
    assert service.requests_left == 80


def test_requests_deferred_by_auth_failure_are_fetched_on_restart(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", harvest_runs=[run(1)])
    out_dir = f"{tmp_path}/out"
    results = ", ".join(f'{{"id": {game_id}}}' for game_id in range(20))
    key_renewed_marker = tmp_path / "renewed"

    def respond(url, prior_attempts):
        if "page=" in url:
            return HttpResponse(200, f'{{"results": [{results}]}}')
        return HttpResponse(200 if key_renewed_marker.exists() else 401, "{}")

    def run_harvest():
        progress_df = harvest_live_service(
            spark, data_dir, out_dir, client, 1000, 2, last_page=1, patience=3
        )
        return collect_sorted_rows(progress_df, "details_landed", "details_pending")

    client, get_request_counts = make_recording_client(tmp_path, respond)
    assert run_harvest() == [(0, 20)] and get_request_counts().total() == 1 + 2 * 3
    key_renewed_marker.touch()
    assert run_harvest() == [(20, 0)]
    saved_statuses = read_table_output(f"{out_dir}/detail_responses.parquet", "status")
    assert Counter(saved_statuses) == {(401,): 6, (200,): 20}


def test_long_cooldown_ends_the_job_and_persists_to_the_next_run(spark, tmp_path):
    client, get_request_counts = make_recording_client(
        tmp_path, lambda *_: HttpResponse(429, "", retry_after=86_400)
    )
    service = LiveService(client, 1000, 1, pause_dir=f"{tmp_path}/pauses", max_wait=60)
    assert fetch_statuses(service, make_urls_df(spark, 5), tmp_path) == [
        (f"{SECTION_URL}10", 429)
    ]
    assert (
        fetch_statuses(service, make_urls_df(spark, 5), tmp_path) == []
        and get_request_counts().total() == 1
    )


def test_client_stops_waiting_when_cooldown_is_extended_beyond_max_wait(tmp_path):
    client_cooldown, peer_cooldown = (
        SharedCooldown(f"file:{tmp_path}/pauses", connection_id)
        for connection_id in (0, 1)
    )
    peer_cooldown.extend(time.time() + 30)
    sleep_durations = []

    def fake_sleep(seconds):
        sleep_durations.append(seconds)
        SharedCooldown(f"file:{tmp_path}/pauses", 2).extend(time.time() + 900)

    client, get_request_counts = make_recording_client(
        tmp_path,
        lambda *_: HttpResponse(200, ""),
        pause=client_cooldown,
        sleep=fake_sleep,
        max_wait=60,
    )
    assert not list(client.tries(SECTION_URL)) and not get_request_counts()
    assert sleep_durations == [pytest.approx(30, abs=5)]
