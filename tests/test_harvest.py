"""Tests for the harvest jobs against a sequential reference crawl of pages and details."""

import json
from operator import itemgetter

import pytest

from gameshelf.plans.exporting.end_to_end import wide_harvest_to_export
from gameshelf.plans.harvesting.details import compact_detail_responses
from gameshelf.plans.harvesting.harvest import failure_log, harvest_narrow, harvest_wide
from gameshelf.plans.harvesting.listings import harvest_resume_points, listing_entries
from gameshelf.schemas import RECORD
from tests.helpers import (
    assert_matches_statement,
    make_detail_response,
    sort_rows,
    make_listing,
    page,
    read_rows,
    collect_sorted_rows,
    run,
    read_table_output,
    read_text_output,
    write_tables,
)


def _get_latest_successful_responses(data_dir, table, key_column):
    """Return each request's latest response body if it is a JSON object with status 200."""
    responses = sorted(
        read_rows(data_dir, table), key=itemgetter("fetched_at", "response_id")
    )
    bodies = {}
    for request, response in {
        (r["run_id"], r[key_column]): r for r in responses
    }.items():
        try:
            body = json.loads(response["body"])
        except (TypeError, ValueError):
            continue
        if response["status"] == 200 and isinstance(body, dict):
            bodies[request] = body
    return bodies


def _reference_crawl(data_dir):
    pages = _get_latest_successful_responses(data_dir, "page_responses", "page")
    for run_config in read_rows(data_dir, "harvest_runs"):
        for page_number in range(run_config["first_page"], 201):
            results = pages.get((run_config["run_id"], page_number), {}).get("results")
            if not results or not isinstance(results, list):
                break
            for pos, element in enumerate(results):
                raw_id = element.get("id") if isinstance(element, dict) else None
                is_bigint = type(raw_id) is int and -(2**63) <= raw_id < 2**63
                yield run_config["run_id"], page_number, pos, (
                    raw_id if is_bigint else None
                ), element


def _to_canonical_json(value):
    return json.dumps(value, sort_keys=True)


def _collect_canonical_rows(df):
    return [
        (*row, _to_canonical_json(json.loads(json_text)))
        for *row, json_text in collect_sorted_rows(df)
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_dir(tmp_path):
    """Dataset where run 1 fails on page 3, run 2 has no responses and run 3 exhausts its listing."""
    genres = [{"id": 4, "name": "RPG", "slug": "rpg"}]
    return write_tables(
        tmp_path / "small",
        harvest_runs=[run(1), run(2, first_page=9), run(3)],
        page_responses=[
            page(1, 1, make_listing(7, 8)),
            page(1, 2, make_listing(7)),
            page(1, 3, None, status=500),
            page(1, 4, make_listing(9)),
            page(3, 1, make_listing()),
        ],
        detail_responses=[
            make_detail_response(1, 7, {"id": 70, "genres": genres}),
            make_detail_response(1, 8, {}, status=404),
        ],
    )


def test_listing_entries(spark, data_dir):
    expected = [
        (*entry, _to_canonical_json(element))
        for *entry, element in _reference_crawl(data_dir)
    ]
    assert _collect_canonical_rows(listing_entries(spark, data_dir)) == sort_rows(
        expected
    )


def test_wide_harvest(spark, data_dir):
    details = _get_latest_successful_responses(
        data_dir, "detail_responses", "request_id"
    )
    fallback = {"description": "Failed to retrieve description"}
    expected = []
    for run_id, page_number, pos, game_id, element in _reference_crawl(data_dir):
        description = details.get((run_id, game_id), fallback).get(
            "description", "No description available"
        )
        enriched = (element if isinstance(element, dict) else {}) | {
            "description": description
        }
        expected.append(
            (
                run_id,
                page_number,
                pos,
                game_id,
                description,
                _to_canonical_json(enriched),
            )
        )
    assert _collect_canonical_rows(harvest_wide(spark, data_dir)) == sort_rows(expected)


def test_valid_json_edge_cases_do_not_drop_records(spark, tmp_path):
    # Synthetic edge cases: unpaired surrogates, duplicate keys and values of the wrong type.
    json_fragments = [
        r'"name": "cut \ud83d", "genres": [{"name": "\udc00"}], "description": "\ud83d"',
        '"genres": [{"name": "a", "name": "b"}], "description": "x", "description": "y"',
        '"genres": "[", "parent_platforms": [{"platform": 5}, 7], "slug": {"a": [1]}',
        '"rating": 1e999, "metacritic": {"score": 9}, "playtime": [], "description": [null]',
    ]
    bodies = [
        f'{{"id": {game_id}, {fragment}}}'
        for game_id, fragment in enumerate(json_fragments)
    ]
    data_dir = write_tables(
        tmp_path,
        harvest_runs=[run(1)],
        page_responses=[page(1, 1, f'{{"results": [{", ".join(bodies)}]}}')],
        detail_responses=[
            make_detail_response(1, game_id, body)
            for game_id, body in enumerate(bodies)
        ],
    )
    for job in (harvest_narrow, wide_harvest_to_export):
        rows = collect_sorted_rows(job(spark, data_dir), "id", "description")
        assert [game_id for game_id, _ in rows] == [0, 1, 2, 3]
        assert rows[1] == (1, "y")


def test_last_page_is_configurable(spark, small_dir):
    assert collect_sorted_rows(
        listing_entries(spark, small_dir, last_page=1), "game_id"
    ) == [(7,), (8,)]


def test_wide_harvest_reports_counts_and_failed_pages(spark, small_dir, out_dir):
    harvest_wide(spark, small_dir, out_dir)
    assert read_table_output(f"{out_dir}/run_report", "run_id", "records") == [
        (1, 3),
        (2, 0),
        (3, 0),
    ]
    assert read_table_output(f"{out_dir}/failures", "run_id", "page", "status") == [
        (1, 3, 500),
        (2, 9, None),
    ]


def test_narrow_harvest_writes_complete_records_and_logs_failures(
    spark, small_dir, out_dir
):
    harvest_narrow(spark, small_dir, out_dir)
    rows = [
        json.loads(line)
        for line in read_text_output(f"{out_dir}/snapshot").splitlines()
    ]
    assert sorted((row["run_id"], row["page"], row["pos"]) for row in rows) == [
        (1, 1, 0),
        (1, 2, 0),
    ]
    assert rows[0]["record"].keys() == RECORD.keys()
    assert rows[0]["record"]["genres"] == [{"id": 4, "name": "RPG", "slug": "rpg"}]
    assert read_table_output(f"{out_dir}/run_report", "run_id", "records") == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    failures_df = spark.read.parquet(f"{out_dir}/failures")
    assert (1, "detail", 1, 1, 8, 404, "failed") in collect_sorted_rows(failures_df)
    assert collect_sorted_rows(failures_df) == collect_sorted_rows(
        failure_log(spark, small_dir)
    )


@pytest.mark.parametrize("harvest", [harvest_wide, harvest_narrow])
def test_empty_harvest_overwrites_snapshot(
    spark, small_dir, empty_dir, out_dir, harvest
):
    assert harvest(spark, small_dir, out_dir).count() > 0
    assert harvest(spark, empty_dir, out_dir).count() == 0


def test_incomplete_runs_get_resume_points(spark, small_dir, out_dir):
    resume_points_df = harvest_resume_points(spark, small_dir, out_dir)
    assert collect_sorted_rows(resume_points_df) == [
        (1, "failed", 2, 3, 3, 500, 3),
        (2, "missing", 0, 0, 9, None, 9),
        (3, "exhausted", 0, 0, 1, 200, None),
    ]
    assert read_table_output(f"{out_dir}/runs_to_resume", "run_id", "first_page") == [
        (1, 3),
        (2, 9),
    ]


def test_log_compaction_preserves_harvest_results(
    spark, awkward_dir, out_dir, tmp_path
):
    compacted_df = compact_detail_responses(spark, awkward_dir, out_dir)
    tables = {
        name: read_rows(awkward_dir, name)
        for name in ("harvest_runs", "page_responses")
    }
    compacted_dir = write_tables(
        tmp_path, detail_responses=compacted_df.toArrow().to_pylist(), **tables
    )
    assert_matches_statement(
        harvest_narrow(spark, compacted_dir), "harvest_narrow", awkward_dir
    )
    partition_path = f"{out_dir}/compacted/fetched_on=2025-03-03"
    assert read_table_output(partition_path, "run_id", "request_id") == [(3, 1)]
