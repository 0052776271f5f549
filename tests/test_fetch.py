"""Tests for fetching. No test opens a connection: responses come from tables or a fake transport."""

import gzip
import json
from email.utils import formatdate
from io import BytesIO
from itertools import count
from pathlib import Path
from time import time
from unittest.mock import Mock
from urllib.parse import parse_qs, urlsplit

import pytest

from gameshelf.plans.harvesting import fetch
from gameshelf.plans.harvesting.details import retry_outcomes
from gameshelf.plans.harvesting.harvest import harvest_wide
from gameshelf.sources.http_client import (
    MAX_RETRY_AFTER_SECONDS,
    HttpClient,
    KeepAliveTransport,
    HttpResponse,
)
from gameshelf.sources.landing import ResponseLog
from gameshelf.sources.service import LiveService
from tests.helpers import (
    SECTION_URL,
    append_input_file,
    make_detail_response,
    make_listing,
    page,
    collect_sorted_rows,
    run,
    write_tables,
)

# Dummy key for these tests, not a real credential.
ACCESS_KEY = "test key/123"


class ScriptedTransport:
    """Fake transport that returns canned responses in order and records requests and sleeps."""

    def __init__(self, *responses):
        self.replies = list(responses)
        self.requests = []
        self.pauses = []

    def __call__(self, url, timeout):
        self.requests.append((url, timeout))
        response = self.replies.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    def client(self, **client_kwargs):
        return HttpClient(
            ACCESS_KEY, transport=self, sleep=self.pauses.append, **client_kwargs
        )


def test_access_key_is_sent_in_requests_and_redacted_from_output():
    transport = ScriptedTransport(
        HttpResponse(200, "next: ?key=test+key%2F123, or test key/123"),
        HttpResponse(200, ""),
    )
    client = transport.client(timeout=3)
    response = next(client.tries("https://x.example/a?page=1"))
    assert response.body == "next: ?key=REDACTED, or REDACTED"
    next(client.tries("https://x.example/a/7"))
    assert transport.requests == [
        ("https://x.example/a?page=1&key=test+key%2F123", 3),
        ("https://x.example/a/7?key=test+key%2F123", 3),
    ]
    assert ACCESS_KEY not in repr(client)


@pytest.mark.parametrize(
    "echo", ["test%20key%2F123", "test%20key/123", r"test key\/123", r"test%20key\/123"]
)
def test_escaped_access_key_is_redacted(echo):
    client = ScriptedTransport(HttpResponse(200, f"?key={echo}&page=2")).client()
    assert next(client.tries("https://x.example/")).body == "?key=REDACTED&page=2"


def test_transient_failures_are_retried_with_backoff():
    transport = ScriptedTransport(
        TimeoutError(),
        HttpResponse(503, ""),
        HttpResponse(429, "", 30),
        HttpResponse(200, "{}"),
    )
    responses = transport.client().tries("https://x.example/")
    assert [response.status for response in responses] == [None, 503, 429, 200]
    assert transport.pauses == [1, 2, pytest.approx(30, abs=1)]


def test_long_retry_after_is_honored_across_urls():
    transport = ScriptedTransport(
        HttpResponse(429, "", 3600), HttpResponse(429, "", 900), HttpResponse(200, "{}")
    )
    client = transport.client(attempts=2)
    assert (
        len(
            [*client.tries("https://x.example/1"), *client.tries("https://x.example/2")]
        )
        == 3
    )
    assert transport.pauses == pytest.approx([3600, 900], abs=1)


@pytest.mark.parametrize(
    ("replies", "final"),
    [
        ([HttpResponse(404, "no")], HttpResponse(404, "no")),
        ([OSError(), OSError()], HttpResponse(None, None)),
    ],
)
def test_persistent_failures_are_returned(replies, final):
    transport = ScriptedTransport(*replies)
    assert list(transport.client(attempts=2).tries("https://x.example/"))[-1] == final
    assert not transport.replies


def test_requests_are_rate_limited():
    transport = ScriptedTransport(HttpResponse(200, ""), HttpResponse(200, ""))
    client = transport.client(interval=600)
    next(client.tries("https://x.example/1"))
    next(client.tries("https://x.example/2"))
    assert transport.pauses == [pytest.approx(600, abs=30)]


class FakeNetwork:
    """Fake network whose sockets replay the given responses and record the data sent."""

    def __init__(self, monkeypatch, *responses):
        self.responses = list(responses)
        self.opened = []
        self.sent = []
        monkeypatch.setattr("socket.create_connection", self._open)
        monkeypatch.setattr("gameshelf.sources.http_client.getproxies", dict)

    def _open(self, address, *_):
        self.opened.append(address)
        return Mock(
            sendall=self.sent.append, makefile=lambda _: BytesIO(self.responses.pop(0))
        )

    def request_lines(self):
        return [request.decode().partition(" HTTP/")[0] for request in self.sent]


def make_http_response(status, body="", *headers):
    body = body.encode() if isinstance(body, str) else body
    lines = [f"HTTP/1.1 {status} -", f"Content-Length: {len(body)}", *headers]
    return "\r\n".join([*lines, "", ""]).encode() + body


def test_transport_reads_status_body_and_retry_after_over_one_connection(monkeypatch):
    network = FakeNetwork(
        monkeypatch,
        make_http_response(200, "é"),
        make_http_response(429, "later", "Retry-After: 7"),
        make_http_response(503, "", f"Retry-After: {formatdate(time() + 600)}"),
    )
    transport = KeepAliveTransport()
    assert transport("http://x.example/a?page=1", 1) == HttpResponse(200, "é")
    assert transport("http://x.example/busy", 1) == HttpResponse(429, "later", 7)
    assert transport("http://x.example", 1).retry_after == pytest.approx(600, abs=5)
    assert network.opened == [("x.example", 80)]
    assert network.request_lines() == ["GET /a?page=1", "GET /busy", "GET /"]


def test_gzip_is_requested_and_corrupt_bodies_are_rejected(monkeypatch):
    compressed = gzip.compress("é".encode())
    # The last three bodies are intentionally invalid gzip.
    bodies = [compressed, compressed[:-9], compressed[:10] + b"\xff" * 9, b"plain"]
    network = FakeNetwork(
        monkeypatch,
        *(make_http_response(200, body, "Content-Encoding: gzip") for body in bodies),
    )
    client = HttpClient(ACCESS_KEY, attempts=1)
    responses = [next(client.tries("http://x.example/")) for _ in bodies]
    assert responses == [HttpResponse(200, "é"), *[HttpResponse(None, None)] * 3]
    assert b"Accept-Encoding: gzip" in network.sent[0] and len(network.opened) == 1


def test_size_limit_applies_to_raw_and_decompressed_bodies(monkeypatch):
    monkeypatch.setattr("gameshelf.sources.http_client.MAX_BODY_BYTES", 100_000)
    gzip_bomb = make_http_response(
        200, gzip.compress(b"x" * 100_001), "Content-Encoding: gzip"
    )
    FakeNetwork(
        monkeypatch,
        make_http_response(200, "x" * 100_001),
        gzip_bomb,
        make_http_response(200, "x" * 100_000),
    )
    client = HttpClient(ACCESS_KEY, attempts=1)
    bodies = [next(client.tries("http://x.example/")).body for _ in range(3)]
    assert bodies == [None, None, "x" * 100_000]


def test_chunked_body_is_read_unless_truncated_or_timed_out(monkeypatch):
    def make_chunked_response(num_chunks, terminator=b"0\r\n\r\n"):
        headers = b"HTTP/1.1 200 -\r\nTransfer-Encoding: chunked\r\n\r\n"
        return headers + b"1\r\nx\r\n" * num_chunks + terminator

    FakeNetwork(
        monkeypatch,
        make_chunked_response(3),
        make_chunked_response(3, terminator=b""),
        make_chunked_response(50),
        make_chunked_response(0),
    )
    fake_clock = Mock(monotonic=count().__next__)
    monkeypatch.setattr("gameshelf.sources.http_client.time", fake_clock)
    client = HttpClient(ACCESS_KEY, timeout=1, attempts=1)
    bodies = [next(client.tries("http://x.example/")).body for _ in range(4)]
    assert bodies == ["xxx", None, None, ""]


@pytest.mark.parametrize(
    ("header", "wait"),
    [
        ("9" * 400, MAX_RETRY_AFTER_SECONDS),
        (f"1 Jan {'9' * 30} 00:00 GMT", 0),
        ("soon", 0),
        ("-5", 0),
    ],
    ids=range(4),
)
def test_invalid_retry_after_is_capped_or_ignored(monkeypatch, header, wait):
    FakeNetwork(monkeypatch, make_http_response(429, "later", f"Retry-After: {header}"))
    assert KeepAliveTransport()("http://x.example/", 1) == HttpResponse(
        429, "later", wait
    )


def test_reconnects_after_server_closes_connection(monkeypatch):
    truncated = make_http_response(200, "whole")[:-2]
    network = FakeNetwork(
        monkeypatch,
        make_http_response(200, "1"),
        b"",
        make_http_response(200, "2"),
        truncated,
        b"",
    )
    client = HttpClient(ACCESS_KEY, attempts=1)
    bodies = [next(client.tries("http://x.example/")).body for _ in range(4)]
    assert bodies == ["1", "2", None, None] and len(network.opened) == 3


def test_redirects_are_followed_without_forwarding_access_key(monkeypatch):
    redirects = (
        make_http_response(301, "", f"Location: {location}")
        for location in ("8", "http://y.example:81/9")
    )
    network = FakeNetwork(monkeypatch, *redirects, make_http_response(200, "{}"))
    assert next(HttpClient(ACCESS_KEY).tries("http://x.example/a/7")) == HttpResponse(
        200, "{}"
    )
    assert network.request_lines()[1:] == ["GET /a/8", "GET /9"]
    assert network.opened == [("x.example", 80), ("y.example", 81)]


def test_transport_uses_environment_proxy(monkeypatch):
    network = FakeNetwork(
        monkeypatch, make_http_response(200), make_http_response(200, "{}")
    )
    monkeypatch.setattr(
        "gameshelf.sources.http_client.getproxies", lambda: {"http": "p.example:3"}
    )
    assert KeepAliveTransport()("http://x.example/a", 1) == HttpResponse(200, "{}")
    assert network.opened == [("p.example", 3)]
    assert network.request_lines() == ["CONNECT x.example:80", "GET /a"]


def test_non_http_urls_are_rejected():
    assert next(HttpClient(ACCESS_KEY).tries(f"file://{__file__}#")) == HttpResponse(
        None, None
    )


def test_restart_requests_only_missing_pages(spark, tmp_path, out_dir):
    before = [
        page(1, 1, make_listing(1)),
        page(1, 2, None, status=500),
        page(1, 3, make_listing(3)),
    ]
    after = [
        page(1, page_number, make_listing(10 * page_number))
        for page_number in (1, 2, 3, 4)
    ]
    for name, responses in (("before", before), ("after", after)):
        data_dir = write_tables(
            tmp_path / name, harvest_runs=[run(1)], page_responses=responses
        )
        fetched_df = fetch.fetch_listing_pages(spark, data_dir, out_dir)
    bodies = [
        body and json.loads(body)
        for _, body in collect_sorted_rows(fetched_df, "page", "body")
    ]
    assert bodies == [
        make_listing(1),
        make_listing(20),
        make_listing(3),
        make_listing(40),
        None,
    ]


def test_restart_requests_only_missing_details(spark, tmp_path, out_dir):
    listing_tables = {
        "harvest_runs": [run(1)],
        "page_responses": [page(1, 1, make_listing(1, 2, 1, 3))],
    }
    before = [make_detail_response(1, 1, {"try": 1}), make_detail_response(1, 2, "[]")]
    after = [
        make_detail_response(1, 1, {"try": 2}),
        make_detail_response(1, 2, {"try": 2}),
    ]
    for name, responses in (("before", before), ("after", after)):
        data_dir = write_tables(
            tmp_path / name, detail_responses=responses, **listing_tables
        )
        fetched_df = fetch.fetch_game_details(spark, data_dir, out_dir)
    assert collect_sorted_rows(fetched_df, "request_id", "occurrences", "body") == [
        (1, 2, '{"try": 1}'),
        (2, 1, '{"try": 2}'),
        (3, 1, None),
    ]


def _make_five_page_transport(request_log, access_key):
    def transport(url, timeout):
        parsed_url = urlsplit(url)
        query = parse_qs(parsed_url.query)
        with open(request_log, "a") as log_file:
            log_file.write(f"{parsed_url.path} {query.get('page')}\n")
        if query["key"] != [access_key] or "down" in parsed_url.netloc:
            raise ConnectionError
        if "page" not in query:
            game_id = int(parsed_url.path.rpartition("/")[2])
            return HttpResponse(
                404 if game_id == 3 else 200, json.dumps({"description": f"d{game_id}"})
            )
        page_number = int(query["page"][0])
        results = [{"id": page_number}, {"id": 2**60 + 1}] if page_number <= 5 else []
        return HttpResponse(200, json.dumps({"self": url, "results": results}))

    return transport


def test_live_harvest_writes_inputs_for_downstream_jobs(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    request_log = tmp_path / "requests.txt"
    append_input_file(
        data_dir, "harvest_runs", [run(1), run(2, base_url="https://down.example/")]
    )
    transport = _make_five_page_transport(str(request_log), ACCESS_KEY)
    client = HttpClient(ACCESS_KEY, attempts=1, transport=transport)

    def run_harvest():
        request_log.write_text("")
        progress_df = fetch.harvest_live_service(
            spark, data_dir, data_dir, client, 1000, 2
        )
        return collect_sorted_rows(progress_df), sorted(
            request_log.read_text().splitlines()
        )

    progress, requests = run_harvest()
    assert progress == [
        (1, "exhausted", 5, 5, 1, None),
        (2, "failed", 0, 0, 0, "https://down.example/games?page=1&page_size=20"),
    ]
    page_requests = 1 + 2 + 4
    detail_requests = 6
    unreachable_requests = 1
    assert (
        len(requests)
        == len(set(requests))
        == page_requests + detail_requests + unreachable_requests
    )
    assert run_harvest() == (progress, ["/a/games/3 None", "/games ['1']"])

    landed_df = spark.read.parquet(f"{data_dir}/page_responses.parquet")
    assert landed_df.count() == landed_df.select("response_id").distinct().count()
    assert "123" not in repr(collect_sorted_rows(landed_df, "url", "body"))
    assert set(
        collect_sorted_rows(harvest_wide(spark, data_dir), "game_id", "description")
    ) == {
        *((game_id, f"d{game_id}") for game_id in (1, 2, 4, 5, 2**60 + 1)),
        (3, "Failed to retrieve description"),
    }


def test_harvest_stops_at_quota_and_resumes_on_restart(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    request_log = tmp_path / "requests.txt"
    append_input_file(data_dir, "harvest_runs", [run(1)])
    client = HttpClient(
        ACCESS_KEY, transport=_make_five_page_transport(request_log, ACCESS_KEY)
    )

    def run_harvest(quota):
        progress_df = fetch.harvest_live_service(
            spark, data_dir, data_dir, client, 1000, 2, quota
        )
        request_count = len(request_log.read_text().splitlines())
        return request_count, collect_sorted_rows(
            progress_df, "good_pages", "details_landed", "details_pending"
        )

    assert run_harvest(2) == (2, [(2, 0, 3)])
    assert run_harvest(1) == (3, [(3, 0, 4)])


def test_persistent_failures_do_not_starve_other_requests(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, harvest_runs=[run(1)], page_responses=[page(1, 1, make_listing(1, 2))]
    )
    client = HttpClient(
        ACCESS_KEY, transport=lambda url, timeout: HttpResponse(404, "")
    )
    for _ in range(2):
        service = LiveService(
            client, requests_per_second=1000, connections=1, requests_left=1
        )
        fetched_df = fetch.fetch_game_details(spark, data_dir, out_dir, service)
    assert collect_sorted_rows(fetched_df, "request_id", "status") == [
        (1, 404),
        (2, 404),
    ]


def test_batches_cover_each_request_exactly_once(spark, out_dir):
    client = HttpClient(
        ACCESS_KEY, transport=lambda url, timeout: HttpResponse(200, "{}")
    )
    service = LiveService(
        client, requests_per_second=1000, connections=2, portion_seconds=0.01
    )
    requests_df = spark.range(25).selectExpr(f"'{SECTION_URL}' || id AS url")
    batches = [
        collect_sorted_rows(batch_df, "url")
        for batch_df in service.answer(requests_df, out_dir)
    ]
    assert len(batches) == 3
    assert sorted(url for batch in batches for url in batch) == collect_sorted_rows(
        requests_df
    )


def test_no_requests_are_sent_without_access_key(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.delenv(fetch.ACCESS_KEY_VARIABLE, raising=False)
    data_dir = write_tables(tmp_path, harvest_runs=[run(1, first_page=4)])
    assert collect_sorted_rows(
        fetch.harvest_live_service(spark, data_dir, out_dir)
    ) == [(1, "not_requested", 0, 0, 0, f"{SECTION_URL}games?page=4&page_size=20")]
    assert not Path(out_dir).exists()


def test_every_attempt_is_logged_and_counts_against_quota(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data", harvest_runs=[run(1), run(2), run(3)])
    request_log = tmp_path / "requests.txt"

    def throttled_transport(url, timeout):
        with open(request_log, "a") as log_file:
            log_file.write("sent\n")
        return HttpResponse(429, "")

    fetch.harvest_live_service(
        spark,
        data_dir,
        out_dir,
        HttpClient(ACCESS_KEY, backoff=0, transport=throttled_transport),
        1000,
        2,
        5,
    )
    landed_df = spark.read.parquet(f"{out_dir}/page_responses.parquet")
    assert (
        len(request_log.read_text().split())
        == landed_df.filter("status = 429").count()
        == 5
    )


def test_retry_is_recorded_in_response_log(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, harvest_runs=[run(1)], page_responses=[page(1, 1, make_listing(7))]
    )
    responses = [HttpResponse(429, ""), HttpResponse(200, "{}")]
    client = HttpClient(
        ACCESS_KEY, backoff=0, transport=lambda url, timeout: responses.pop(0)
    )
    fetched_df = fetch.fetch_game_details(
        spark, data_dir, out_dir, LiveService(client, 1000)
    )
    assert collect_sorted_rows(fetched_df, "request_id", "status") == [(7, 200)]
    assert collect_sorted_rows(
        retry_outcomes(spark, out_dir), "failed_status", "retries", "succeeded"
    ) == [(429, 1, 1)]


def test_batch_does_not_scan_other_batches_or_response_log(spark, out_dir, monkeypatch):
    client = HttpClient(
        ACCESS_KEY, transport=lambda url, timeout: HttpResponse(200, "{}")
    )
    service = LiveService(
        client, requests_per_second=1000, connections=2, portion_seconds=0.01
    )
    response_log = ResponseLog(
        spark, out_dir, {"response_id": "BIGINT", "url": "STRING"}
    )
    original_ask, input_row_counts = service._ask, []

    def spy_on_ask(batch_requests_df, *args):
        input_row_counts.append(
            spark.read.parquet(*batch_requests_df.inputFiles()).count()
        )
        return original_ask(batch_requests_df, *args)

    monkeypatch.setattr(service, "_ask", spy_on_ask)
    requests_df = spark.range(25).selectExpr(f"'{SECTION_URL}' || id AS url")
    for batch_df in service.answer(requests_df, f"{out_dir}.journal"):
        response_log.land(batch_df)
        monkeypatch.setattr(response_log, "read", None)
    assert input_row_counts == [10, 10, 5]
    assert spark.read.parquet(out_dir).select("response_id").distinct().count() == 25


def test_page_replay_overfetch_is_bounded(spark, sample_dir, out_dir):
    pages_reached = fetch.fetch_listing_pages(spark, sample_dir, out_dir).count()
    assert (
        pages_reached
        <= spark.read.parquet(f"{out_dir}/page_responses.parquet").count()
        <= 2 * pages_reached
    )
