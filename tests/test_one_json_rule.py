"""All jobs agree on what valid JSON is. The odd JSON here is made up for the tests."""

import json
import random

from gameshelf.jobs import JOBS
from tests.helpers import (
    make_detail_response,
    page,
    collect_sorted_rows,
    run,
    make_snapshot_file,
    write_tables,
)

DUPLICATE_KEY_JSON = '{"a": 1, "a": 2}'
VALUES = [
    "7",
    "7.0",
    '"7"',
    "7e0",
    "1e400",
    "1e-400",
    "null",
    '"x"',
    "[]",
    DUPLICATE_KEY_JSON,
    f"[{DUPLICATE_KEY_JSON}]",
    "07",
]
KEYS = [
    "id",
    "rating",
    "metacritic",
    "playtime",
    "description",
    "genres",
    "name",
    "other",
]


def _generate_json_objects(seed):
    rng = random.Random(seed)
    while True:
        keys = rng.choices(KEYS, k=rng.randrange(4))
        yield "{" + ", ".join(f'"{key}": {rng.choice(VALUES)}' for key in keys) + "}"


def _is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_scan_row_counts_match_validation_counts(spark, tmp_path):
    objects = _generate_json_objects(1)
    contents = [
        f"[{', '.join(next(objects) for _ in range(n % 4))}]" for n in range(400)
    ]
    data_dir = write_tables(
        tmp_path, snapshot_files=[make_snapshot_file(*f) for f in enumerate(contents)]
    )
    verdicts = collect_sorted_rows(
        JOBS["snapshot_validation"](spark, data_dir), "file_id", "verdict", "records"
    )
    assert [verdict != "malformed" for _, verdict, _ in verdicts] == list(
        map(_is_json, contents)
    )
    expected_counts = [
        (file_id, n) for file_id, verdict, n in verdicts if verdict == "ok" and n
    ]
    assert (
        collect_sorted_rows(
            JOBS["snapshot_scan"](spark, data_dir).groupBy("file_id").count()
        )
        == expected_counts
    )


def test_narrow_harvest_and_failure_log_cover_each_entry_once(spark, tmp_path):
    bodies = dict(zip(range(400), _generate_json_objects(2)))
    data_dir = write_tables(
        tmp_path,
        harvest_runs=[run(1)],
        page_responses=[
            page(1, 1, {"results": [{"id": game_id} for game_id in bodies]})
        ],
        detail_responses=[
            make_detail_response(1, game_id, body) for game_id, body in bodies.items()
        ],
    )
    harvested = collect_sorted_rows(JOBS["harvest_narrow"](spark, data_dir), "pos")
    failed = collect_sorted_rows(
        JOBS["failure_log"](spark, data_dir).filter("stage = 'detail'"), "pos"
    )
    assert harvested == [
        (game_id,) for game_id, body in bodies.items() if _is_json(body)
    ]
    assert sorted(harvested + failed) == collect_sorted_rows(
        JOBS["listing_entries"](spark, data_dir), "pos"
    )


def test_type_mismatch_does_not_affect_other_fields(spark, tmp_path):
    fields = '"id": 9.007199254740993e15, "playtime": 1e-400, "name": "a: 1e5"'
    contents = [
        f'[{{{fields}, "metacritic": {value}}}]'
        for value in ("1e400", DUPLICATE_KEY_JSON)
    ]
    data_dir = write_tables(
        tmp_path, snapshot_files=[make_snapshot_file(*f) for f in enumerate(contents)]
    )
    scanned = collect_sorted_rows(
        JOBS["snapshot_scan"](spark, data_dir), "id", "playtime", "metacritic", "name"
    )
    assert scanned == [(2**53 + 1, None, None, "a: 1e5")] * 2
    assert collect_sorted_rows(JOBS["type_misfits"](spark, data_dir).drop("pos")) == [
        (0, "metacritic", "too_large", "1e400"),
        (0, "playtime", "fraction", "1e-400"),
        (1, "metacritic", "not_number", '{"a":1,"a":2}'),
        (1, "playtime", "fraction", "1e-400"),
    ]


def test_export_preserves_numeric_precision_of_listing_elements(spark, tmp_path):
    element = f'{{"id": 9.007199254740993e15, "rating": 4.50, "metacritic": {DUPLICATE_KEY_JSON}}}'
    data_dir = write_tables(
        tmp_path,
        harvest_runs=[run(1)],
        page_responses=[page(1, 1, f'{{"results": [{element}]}}')],
    )
    ((game_id, record),) = collect_sorted_rows(
        JOBS["harvest_wide"](spark, data_dir), "game_id", "record"
    )
    assert game_id is None and record.startswith('{"id":9.007199254740993e15,')
    export_df = JOBS["wide_harvest_to_export"](spark, data_dir)
    assert collect_sorted_rows(export_df, "id", "rating", "metacritic") == [
        (2**53 + 1, 4.5, None)
    ]
