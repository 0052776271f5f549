"""Test sharing detail responses across runs. No test opens a network connection."""

import json

import pytest

from gameshelf.plans.harvesting.fetch import fetch_shared_details, harvest_live_service
from gameshelf.plans.harvesting.harvest import harvest_wide
from gameshelf.sources.http_client import HttpClient, HttpResponse
from tests.helpers import (
    append_input_file,
    make_detail_response,
    make_listing,
    page,
    collect_sorted_rows,
    run,
    read_table_output,
    write_tables,
)


def test_same_day_runs_reuse_first_response_unless_it_failed(spark, tmp_path):
    # Run 2 starts first; run 3 starts after midnight.
    runs = [run(1, started=60), run(2), run(3, started=600)]
    responses = [
        make_detail_response(n, game_id, {"run": n})
        for n in (1, 2, 3)
        for game_id in (7, 8)
    ]
    data_dir = write_tables(
        tmp_path,
        harvest_runs=runs,
        page_responses=[page(n, 1, make_listing(7, 8, 7)) for n in (1, 2, 3)],
        detail_responses=[*responses, make_detail_response(2, 8, "busy", 503, when=1)],
    )
    assert collect_sorted_rows(fetch_shared_details(spark, data_dir)) == [
        (1, 7, True, 200, '{"run": 2}'),
        (1, 8, False, 200, '{"run": 1}'),
        (2, 7, False, 200, '{"run": 2}'),
        (2, 8, False, 503, "busy"),
        (3, 7, False, 200, '{"run": 3}'),
        (3, 8, False, 200, '{"run": 3}'),
    ]
    with pytest.raises(ValueError):
        fetch_shared_details(spark, data_dir, share_hours=0)


def test_live_harvest_requests_each_game_once_across_restarts(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    request_log = tmp_path / "lookups.txt"
    append_input_file(data_dir, "harvest_runs", [run(n) for n in range(5)])

    def transport(url, timeout):
        if "page=" in url:
            return HttpResponse(200, json.dumps(make_listing(7, 8)))
        game_id = url.partition("?")[0].rpartition("/")[2]
        with request_log.open("a") as log:
            log.write(f"{game_id}\n")
        return HttpResponse(200, json.dumps({"description": f"d{game_id}"}))

    def harvest(quota):
        client = HttpClient("made up for the test", transport=transport)
        progress_df = harvest_live_service(
            spark,
            data_dir,
            data_dir,
            client,
            1000,
            2,
            quota,
            last_page=1,
            share_hours=24,
        )
        return (
            set(collect_sorted_rows(progress_df, "details_landed")),
            request_log.read_text().split(),
        )

    assert harvest(5 + 1) == ({(1,)}, ["7"])
    assert harvest(None) == ({(2,)}, ["7", "8"])
    expected_keys = [(n, game_id) for n in range(5) for game_id in (7, 8)]
    assert (
        read_table_output(
            f"{data_dir}/detail_responses.parquet", "run_id", "request_id"
        )
        == expected_keys
    )
    descriptions = collect_sorted_rows(
        harvest_wide(spark, data_dir), "run_id", "game_id", "description"
    )
    assert descriptions == [(n, game_id, f"d{game_id}") for n, game_id in expected_keys]
