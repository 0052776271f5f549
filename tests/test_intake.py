"""Tests for incremental file ingestion. All files are synthetic, some intentionally malformed."""

import os

import pytest

from gameshelf.plans.loading.intake import FILE_LOAD_STATS, load_new_snapshots
from gameshelf.plans.loading.load import load_snapshot_folder
from gameshelf.sources import folders
from gameshelf.sources.snapshots import list_array_files
from tests.helpers import collect_sorted_rows, read_table_output


def write_input_file(input_dir, relative_path, content, mtime):
    path = input_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, (mtime, mtime))


def test_file_discovery_respects_max_depth(spark, tmp_path, out_dir):
    input_dir = tmp_path / "in"
    paths_by_depth = [
        ["a.json"],
        ["day=1/a.json", "x.json/b 100%.json"],
        ["day=2/12:00/c.json.gz"],
    ]
    for path in [
        *sum(paths_by_depth, []),
        "_temporary/d.json",
        ".upload/e.json",
        "day=1/notes.txt",
    ]:
        write_input_file(input_dir, path, "[{}]", 1_000)
    for depth in (0, 1, 9):
        listed_files = collect_sorted_rows(
            list_array_files(spark, str(input_dir), depth), "location"
        )
        assert [path for (path,) in listed_files] == sorted(
            sum(paths_by_depth[: depth + 1], [])
        )
    stats_df = load_snapshot_folder(spark, str(input_dir), out_dir, depth=2)
    assert collect_sorted_rows(stats_df, "file_id", "given_key") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_each_file_version_is_loaded_once(spark, tmp_path, out_dir):
    input_dir = tmp_path / "in"

    def run_load():
        stats_df = load_new_snapshots(spark, str(input_dir), out_dir, depth=1)
        assert stats_df.dtypes == [
            (name, dtype.lower()) for name, dtype in FILE_LOAD_STATS.items()
        ]
        return collect_sorted_rows(stats_df.drop("size_bytes", "records"))

    write_input_file(input_dir, "a.json", '[{"id": 5}, {}]', 2_000.123456)
    write_input_file(input_dir, "b.json", '[{"id": 9', 2_000)
    (input_dir / "growing.json").write_text("[")
    assert run_load() == [
        (1, 1, "a.json", "ok", 1, 1, 0),
        (1, 2, "b.json", "malformed", 0, 0, 0),
    ]

    # The mtime is unchanged, so the new content would only appear if the file were re-read.
    write_input_file(input_dir, "a.json", '[{"id": 77}]', 2_000.123456)
    (input_dir / "growing.json").touch()
    assert run_load() == []

    write_input_file(input_dir, "b.json", '[{"id": 9}, {"id": 5}]', 3_000)
    write_input_file(input_dir, "growing.json", "[]", 3_000)
    write_input_file(input_dir, "late/c.json", '[{"id": 1}]', 1_000)
    assert run_load() == [
        (2, 3, "b.json", "ok", 1, 0, 1),
        (2, 4, "growing.json", "ok", 0, 0, 0),
        (2, 5, "late/c.json", "ok", 1, 0, 0),
    ]
    assert read_table_output(f"{out_dir}/catalog", "id") == [(1,), (5,), (6,), (9,)]
    assert read_table_output(f"{out_dir}/intakes/1/quarantine", "content") == [
        ('[{"id": 9',)
    ]


@pytest.mark.parametrize(
    "stop_at", ["taken_files/part-", "catalog/part-", "done/intake_1"]
)
def test_interrupted_load_does_not_lose_or_duplicate_records(
    spark, tmp_path, out_dir, stop_at
):
    input_dir = tmp_path / "in"
    original_move = folders.move

    def move_or_fail(session, source, target):
        if stop_at in target:
            raise InterruptedError("made-up stop")
        original_move(session, source, target)

    write_input_file(
        input_dir, "a.json", '[{"name": "first"}, {"name": "second"}]', 2_000
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_or_fail)
        load_new_snapshots(spark, str(input_dir), out_dir)
    write_input_file(input_dir, "b.json", '[{"name": "third"}]', 1_000)
    load_new_snapshots(spark, str(input_dir), out_dir)
    catalog_rows = read_table_output(f"{out_dir}/catalog", "id", "name")
    assert catalog_rows == [(1, "first"), (2, "second"), (3, "third")]


def test_missing_input_dir_raises_without_writing_output(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError):
        load_new_snapshots(spark, f"{tmp_path}/absent", out_dir)
    assert not os.path.exists(out_dir)
