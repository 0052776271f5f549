"""Test snapshot validation, reads and writes. The invalid files are synthetic."""

from pathlib import Path

import pytest

from gameshelf.plans.loading.snapshots import (
    snapshot_validation,
    snapshot_write,
    type_misfits,
)
from gameshelf.schemas import SNAPSHOT_POSITION
from gameshelf.sources.snapshots import read_snapshot
from tests import awkward
from tests.helpers import collect_sorted_rows, read_table_output

VERDICTS = {
    "ok": [1, 2, 3, 4, 5, 6],
    "missing": [7],
    "malformed": [8, 9, 10, 11],
    "not_records": [12, 13, 14, 15, 16],
    "bad_id": [17, 18, 19],
}


def test_rejected_files_are_quarantined_with_full_content(spark, awkward_dir, out_dir):
    verdicts = {
        file_id: verdict
        for verdict, file_ids in VERDICTS.items()
        for file_id in file_ids
    }
    result_df = snapshot_validation(spark, awkward_dir, out_dir)
    assert dict(collect_sorted_rows(result_df, "file_id", "verdict")) == verdicts
    assert read_table_output(
        f"{out_dir}/quarantine", "file_id", "verdict", "content"
    ) == [
        (file["file_id"], verdicts[file["file_id"]], file["content"])
        for file in awkward.FILES
        if verdicts[file["file_id"]] != "ok"
    ]


def test_type_mismatches_are_reported_with_reason(spark, awkward_dir):
    assert collect_sorted_rows(type_misfits(spark, awkward_dir)) == [
        (4, 0, "metacritic", "fraction", "92.5"),
        (4, 0, "playtime", "too_large", str(2**63)),
        (4, 0, "rating", "not_number", "4,5"),
        (5, 0, "metacritic", "not_number", ""),
        (5, 0, "playtime", "not_number", "true"),
        (17, 1, "id", "fraction", "7.5"),
        (18, 0, "id", "not_number", "g-7"),
        (18, 1, "id", "not_number", ""),
        (19, 0, "id", "too_large", str(2**63)),
    ]


def test_snapshot_write_is_idempotent(spark, awkward_dir, out_dir):
    snapshot_write(spark, awkward_dir, out_dir)
    assert snapshot_write(spark, awkward_dir, out_dir).count() == len(awkward.RECORDS)


def test_reading_missing_incomplete_or_malformed_snapshot_fails(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, out_dir, SNAPSHOT_POSITION)

    Path(out_dir).mkdir()
    Path(out_dir, "part-0.txt").write_text(
        '{"snapshot_id": 1, "pos": 0, "record": {"id"\n'
    )
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, out_dir, SNAPSHOT_POSITION)

    Path(out_dir, "_SUCCESS").touch()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_snapshot(spark, out_dir, SNAPSHOT_POSITION).collect()
