"""Tests for catalog loading, using sequential inserts as the reference implementation."""

import json
import os
import random
import re
from operator import itemgetter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gameshelf.operators.loading import records_to_insert
from gameshelf.plans.harvesting.harvest import harvest_narrow
from gameshelf.plans.loading.batches import BatchLoader, load_records
from gameshelf.plans.loading.load import (
    load_catalog,
    load_folder,
    load_harvest,
    load_snapshot_folder,
)
from gameshelf.plans.loading.upkeep import backfill_descriptions, refresh_catalog
from gameshelf.schemas import GAMES, RECORD_ORDER
from gameshelf.sources.catalog import open_catalog
from gameshelf.sources.snapshots import read_array_files
from gameshelf.sources.tables import read_table
from tests.helpers import (
    append_input_file,
    assert_same_rows,
    timestamp_at,
    make_detail_response,
    get_executed_plan,
    make_game,
    make_listing,
    page,
    make_record,
    collect_sorted_rows,
    run,
    make_snapshot_file,
    read_table_output,
    read_text_output,
    write_tables,
)


def _simulate_sequential_inserts(existing_ids, incoming):
    """Insert (id, tag) pairs one at a time and return the sorted (key, tag) of each inserted row."""
    keys, inserted = set(existing_ids), []
    for record_id, tag in incoming:
        key = max(keys, default=0) + 1 if record_id is None else record_id
        if key not in keys:
            keys.add(key)
            inserted.append((key, tag))
    return sorted(inserted)


def _get_inserted_rows(spark, existing_ids, incoming_ids):
    records_df = spark.createDataFrame(
        list(enumerate(incoming_ids)), "pos INT, id BIGINT"
    )
    existing_df = spark.createDataFrame([(key,) for key in existing_ids], "id BIGINT")
    return collect_sorted_rows(
        records_to_insert(records_df, existing_df, ["pos"]).records, "id", "pos"
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.sets(st.integers(-9, 9), max_size=3), st.lists(st.none() | st.integers(-9, 20))
)
@example(set(), [None, -5, None])
@example(set(), [-5, None, -4, None])
@example({5}, [None, 6, 5, 9, None, 9])
@example({0}, [None, -(2**63), 2**63 - 2, None])
def test_load_matches_sequential_inserts(spark, existing_ids, incoming_ids):
    expected = _simulate_sequential_inserts(
        existing_ids, [(record_id, pos) for pos, record_id in enumerate(incoming_ids)]
    )
    assert _get_inserted_rows(spark, existing_ids, incoming_ids) == expected


def test_key_generation_continues_across_partitions(spark):
    rng = random.Random(2)
    incoming_ids = [
        rng.choice([None, pos + rng.randrange(-30, 30)]) for pos in range(6000)
    ]
    expected = _simulate_sequential_inserts(
        {40}, [(record_id, pos) for pos, record_id in enumerate(incoming_ids)]
    )
    assert _get_inserted_rows(spark, {40}, incoming_ids) == expected


def test_duplicate_record_is_inserted_once(spark):
    rows = [
        (0, 7, "twice"),
        (0, 7, "twice"),
        (1, 8, "one"),
        (1, 9, "other"),
        (2, None, "keyless"),
    ]
    records_df = spark.createDataFrame(rows, "pos INT, id BIGINT, name STRING")
    inserted_df = records_to_insert(records_df, spark.range(2), ["pos"]).records
    assert collect_sorted_rows(inserted_df, "id", "name") == [
        (7, "twice"),
        (8, "one"),
        (9, "other"),
        (10, "keyless"),
    ]


def test_full_records_are_scanned_once_and_filtered_before_shuffle(spark, sample_dir):
    records_df, games_df = (
        read_table(spark, sample_dir, name) for name in ("snapshot_records", "games")
    )
    plan = get_executed_plan(
        records_to_insert(records_df, games_df, RECORD_ORDER).records
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*description", plan)) == 1
    assert (
        "Exchange hashpartitioning"
        not in plan[plan.index("BroadcastHashJoin [_record") :]
    )


def test_key_overflow_raises(spark):
    with pytest.raises(Exception, match="no 64-bit key is left"):
        _get_inserted_rows(spark, {2**63 - 1}, [None])


def test_load_writes_report_and_quarantine_and_preserves_existing_rows(
    spark, tmp_path, out_dir
):
    files = [
        make_snapshot_file(
            1, [{"id": 5, "name": "ignored"}, {"id": 9, "name": "first"}, {"id": 9}]
        ),
        make_snapshot_file(2, [{"id": 11}, {"id": 1.5}]),
    ]
    initial_dir = write_tables(
        tmp_path / "a", snapshot_files=files, games=[make_game(5, name="stored")]
    )
    load_catalog(spark, initial_dir, out_dir)
    report = read_text_output(f"{out_dir}/report")
    assert report.startswith("File 1\n")
    numbered_ids = re.findall(r"│ (\d) │\n.*\nGame ID: (\d+)", report)
    assert numbered_ids == [("1", "5"), ("2", "9"), ("3", "9")]
    assert read_table_output(f"{out_dir}/quarantine", "file_id", "verdict") == [
        (2, "bad_id")
    ]

    new_files = [
        make_snapshot_file(3, [{"id": 9, "name": "ignored"}, {"name": "keyless"}])
    ]
    catalog_df = load_catalog(
        spark, write_tables(tmp_path / "b", snapshot_files=new_files), out_dir
    )
    assert collect_sorted_rows(catalog_df, "id", "name") == [
        (5, "stored"),
        (9, "first"),
        (10, "keyless"),
    ]


def test_array_files_in_a_folder_load_oldest_first(spark, tmp_path, out_dir):
    for name, mtime in (("a", 2_000_000), ("b", 1_000_000)):
        file = tmp_path / f"{name}.json"
        file.write_text(json.dumps([{"id": 1, "name": f"é{name}"}], indent=4))
        os.utime(file, (mtime, mtime))
    (tmp_path / "notes.txt").write_text("not a snapshot")
    (tmp_path / "no bytes 100%.json").touch()
    assert collect_sorted_rows(
        load_snapshot_folder(spark, str(tmp_path), out_dir).drop("size_bytes")
    ) == [
        (1, "a.json", "ok", 1, 0, 0, 1),
        (2, "b.json", "ok", 1, 1, 0, 0),
        (3, "no bytes 100%.json", "malformed", None, 0, 0, 0),
    ]
    assert collect_sorted_rows(open_catalog(spark, out_dir).read(), "id", "name") == [
        (1, "éb")
    ]
    assert read_table_output(f"{out_dir}/quarantine", "file_id", "verdict") == [
        (3, "malformed")
    ]


def test_load_summary_includes_every_expected_file(spark, tmp_path, out_dir):
    # The malformed file contents are synthetic.
    contents = [
        b'[{"id": 4}, {}, {"id": 5}, {"id": 4}]',
        None,
        b"",
        b'[{"name": "\xff"}]',
        b"[]",
    ]
    (tmp_path / "in").mkdir()
    for file_id, content in enumerate([*contents, b'[{"id": 99}]']):
        if content is not None:
            (tmp_path / "in" / f"{file_id}.txt").write_bytes(content)
    columns = (
        "id AS file_id",
        "'same' AS file_name",
        "now() AS saved_at",
        "id || '.txt' location",
    )
    spark.range(len(contents)).selectExpr(*columns).write.parquet(
        f"{tmp_path}/expected"
    )
    summary_df = load_snapshot_folder(
        spark, f"{tmp_path}/in", out_dir, f"{tmp_path}/expected"
    )
    assert collect_sorted_rows(summary_df.drop("file_name")) == [
        (0, 37, "ok", 4, 1, 1, 2),
        (1, None, "missing", None, 0, 0, 0),
        (2, 0, "malformed", None, 0, 0, 0),
        (3, 15, "malformed", None, 0, 0, 0),
        (4, 2, "ok", 0, 0, 0, 0),
    ]
    assert read_table_output(f"{out_dir}/quarantine", "file_id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(open_catalog(spark, out_dir).read(), "id") == [
        (4,),
        (5,),
    ]


def _make_expected_files_df(spark, locations):
    rows = [
        (file_id, "name", timestamp_at(0), location)
        for file_id, location in enumerate(locations)
    ]
    return spark.createDataFrame(
        rows, "file_id BIGINT, file_name STRING, saved_at TIMESTAMP, location STRING"
    )


def test_only_nonexistent_files_are_reported_missing(spark, tmp_path):
    paths_in_folder = [
        "day1/y.json",
        "_x.json",
        ".hidden",
        "a%20b [1]*?.json",
        "12:30.json",
        "plain.gz",
    ]
    existing_paths = [*paths_in_folder, "../up.json", f"{tmp_path}/absolute.json"]
    (tmp_path / "in" / "day1").mkdir(parents=True)
    for location in existing_paths:
        (tmp_path / "in" / location).write_text(location)
    missing_paths = ["y.json", "day1", "day2/y.json", "_x.json/deeper", "", None]
    expected_files_df = _make_expected_files_df(
        spark, [*existing_paths, f"file://{existing_paths[-1]}", *missing_paths]
    )
    files = collect_sorted_rows(
        read_array_files(spark, f"{tmp_path}/in", expected_files_df),
        "file_id",
        "content",
    )
    assert [content for _, content in files] == [
        *existing_paths,
        existing_paths[-1],
        *(None for _ in missing_paths),
    ]


def test_loads_compressed_files_and_rejects_corrupt_ones(spark, tmp_path, out_dir):
    def compress(text, compression):
        return pa.compress(text.encode(), compression, asbytes=True)

    files = {
        "a.json.gz": compress('[{"id": 1},', "gzip") + compress('{"id": 2}]', "gzip"),
        "b.json.zst": compress('[{"id": 3}]', "zstd"),
        "c.json": compress('[{"id": 4}]', "gzip"),
        # Truncated to simulate an interrupted upload.
        "d.json.gz": compress('[{"id": 5}]', "gzip")[:-4],
        "e.json.zst": compress('[{"id": 6}]', "zstd")[:-2],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    summary_df = load_snapshot_folder(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(summary_df, "file_name", "size_bytes", "verdict") == [
        (name, len(content), "ok" if name < "d" else "malformed")
        for name, content in files.items()
    ]
    assert read_table_output(f"{out_dir}/catalog", "id") == [(1,), (2,), (3,), (4,)]


def test_missing_folder_reports_all_expected_files_missing(spark, tmp_path, out_dir):
    summary_df = load_folder(
        spark, f"{tmp_path}/absent", _make_expected_files_df(spark, ["a.json"]), out_dir
    )
    assert collect_sorted_rows(summary_df, "size_bytes", "verdict") == [
        (None, "missing")
    ]
    with pytest.raises(FileNotFoundError):
        load_snapshot_folder(spark, f"{tmp_path}/absent", out_dir)


def test_zero_id_accepts_any_exponent(spark, tmp_path, out_dir):
    files = [
        make_snapshot_file(
            1, '[{"id": 0e99, "metacritic": -0.0E+38, "playtime": "0e9999999999"}]'
        )
    ]
    catalog_df = load_catalog(
        spark, write_tables(tmp_path, snapshot_files=files), out_dir
    )
    assert collect_sorted_rows(catalog_df, "id", "metacritic", "playtime") == [
        (0, 0, 0)
    ]


def test_load_harvest_is_idempotent_and_needs_no_response_tables(
    spark, tmp_path, out_dir
):
    runs = [run(1, started=5), run(2, started=0)]
    responses_dir = write_tables(
        tmp_path / "fetched",
        harvest_runs=runs,
        page_responses=[page(1, 1, make_listing(7, 8)), page(2, 1, make_listing(5, 7))],
        detail_responses=[
            *(
                make_detail_response(run_id, 7, {"id": 7, "name": f"run {run_id}"})
                for run_id in (1, 2)
            ),
            make_detail_response(1, 8, {}),
            make_detail_response(2, 5, {"id": 5}),
        ],
    )
    harvest_narrow(spark, responses_dir, f"{tmp_path}/harvest")
    data_dir = write_tables(
        tmp_path / "data", harvest_runs=runs, games=[make_game(5, name="stored")]
    )
    for _ in range(2):
        catalog_df = load_harvest(
            spark, data_dir, f"{tmp_path}/harvest/snapshot", out_dir
        )
        assert collect_sorted_rows(
            catalog_df, "id", "name", "source_run_id", "source_page", "source_pos"
        ) == [
            (5, "stored", None, None, None),
            (7, "run 2", 2, 1, 1),
            (8, None, 1, 1, 1),
        ]


@pytest.mark.parametrize(
    "line", [None, '{"run_id": 1', '{"record": {}}', '{"run_id":1,"page":1,"pos":0}']
)
def test_missing_or_malformed_harvest_writes_nothing(
    spark, empty_dir, tmp_path, out_dir, line
):
    if line:
        (tmp_path / "part-0.txt").write_text(line)
        (tmp_path / "_SUCCESS").touch()
    with pytest.raises(Exception, match="(?i)malformed|no finished snapshot"):
        load_harvest(spark, empty_dir, str(tmp_path), out_dir)
    assert not os.path.exists(out_dir)


def test_records_with_same_timestamp_are_split_into_batches(spark, tmp_path, out_dir):
    record_keys = [(snapshot_id, pos) for snapshot_id in range(5) for pos in range(2)]
    data_dir = write_tables(
        tmp_path, snapshot_records=[make_record(*key, None) for key in record_keys]
    )
    records_df = read_table(spark, data_dir, "snapshot_records")
    batches = BatchLoader(spark, out_dir).pending_batches(records_df, 3)
    actual = [collect_sorted_rows(batch, "snapshot_id", "pos") for batch in batches]
    assert actual == [
        record_keys[:3],
        record_keys[3:6],
        record_keys[6:9],
        record_keys[9:],
    ]


@pytest.mark.parametrize(("finished", "later_batch_rows"), [(0, 48), (1, 8), (2, 9)])
def test_resumed_load_matches_sequential_inserts(
    spark, tmp_path, out_dir, finished, later_batch_rows
):
    rng = random.Random(finished)
    records = [
        make_record(
            snapshot_id, pos, rng.choice([None, rng.randrange(40)]), rng.randrange(9)
        )
        for snapshot_id in range(4)
        for pos in range(12)
    ]
    data_dir = write_tables(tmp_path, snapshot_records=records, games=[make_game(7)])

    loader = BatchLoader(spark, out_dir, read_table(spark, data_dir, "games"))
    batches = list(
        loader.pending_batches(read_table(spark, data_dir, "snapshot_records"), 16)
    )
    for batch in batches[:finished]:
        loader.write(batch)
        loader.mark_done(batch)
    loader.write(batches[finished])
    catalog_df = load_records(spark, data_dir, out_dir, later_batch_rows)

    sorted_records = sorted(records, key=itemgetter(*RECORD_ORDER))
    inserted = _simulate_sequential_inserts(
        {7}, [(r["id"], (r["snapshot_id"], r["pos"])) for r in sorted_records]
    )
    assert_same_rows(
        collect_sorted_rows(catalog_df, "id", "source_snapshot_id", "source_pos"),
        [(7, None, None), *((key, *source) for key, source in inserted)],
    )


def test_late_arriving_snapshot_is_loaded(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, snapshot_records=[make_record(1, 0, None, when=100)]
    )
    load_records(spark, data_dir, out_dir)
    append_input_file(data_dir, "snapshot_records", [make_record(2, 0, 50, when=0)])
    assert collect_sorted_rows(load_records(spark, data_dir, out_dir), "id") == [
        (1,),
        (50,),
    ]


def test_refresh_is_idempotent(spark, awkward_dir, out_dir):
    first_run_rows = collect_sorted_rows(
        refresh_catalog(spark, awkward_dir, out_dir), *GAMES
    )
    second_run_df = refresh_catalog(spark, awkward_dir, out_dir)
    assert_same_rows(collect_sorted_rows(second_run_df, *GAMES), first_run_rows)
    assert set(collect_sorted_rows(second_run_df, "action")) == {
        ("kept",),
        ("replaced",),
    }
    assert read_table_output(f"{out_dir}/without_id", "snapshot_id", "pos") == [
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_backfill_updates_only_missing_descriptions(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        games=[
            make_game(1, name="a"),
            make_game(2, name="b", description="own"),
            make_game(3, description=""),
        ],
        detail_responses=[
            make_detail_response(1, 1, {"description": "<p>old</p>"}),
            make_detail_response(2, 1, {"description": "<p>found</p>"}, when=1),
            make_detail_response(
                3, 1, {"description": "<p>No description available</p>"}, when=2
            ),
            make_detail_response(1, 2, {"description": "unwanted"}),
            make_detail_response(1, 3, {"description": 7}),
        ],
    )
    backfill_descriptions(spark, data_dir, out_dir)
    catalog_df = open_catalog(spark, out_dir).read()
    assert collect_sorted_rows(catalog_df, "id", "name", "description") == [
        (1, "a", "found"),
        (2, "b", "own"),
        (3, None, ""),
    ]
