"""Tests for incremental change exports and key validation of a catalog with external writers."""

import pytest

from gameshelf.operators.changes import detect_changes
from gameshelf.plans.exporting import deliveries
from gameshelf.plans.exporting.deliveries import export_changes
from gameshelf.plans.loading.upkeep import verify_catalog_keys
from gameshelf.sources.catalog import open_archive, open_catalog
from tests.helpers import get_executed_plan, collect_sorted_rows, read_table_output


@pytest.fixture
def games(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "id BIGINT, name STRING, rating DOUBLE"
    )


def test_replayed_changes_match_catalog_after_interrupted_export(
    spark, games, tmp_path, out_dir
):
    data_dir = str(tmp_path / "store")
    catalog = open_catalog(
        spark, data_dir, games((1, "a", 1.0), (2, None, None), (3, "c", 3.0))
    )

    def run_export():
        return collect_sorted_rows(
            export_changes(spark, data_dir, out_dir), "id", "change", "changed_columns"
        )

    def interrupt(*_):
        raise InterruptedError("made-up stop")

    assert run_export() == [(game_id, "added", None) for game_id in (1, 2, 3)]
    catalog.replace(games((1, "a", 1.0), (2, "", 0.0), (4, "d", None)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "digests_after", interrupt)
        run_export()
    catalog.upsert(games((2, None, 0.0)))
    assert run_export() == [
        (2, "changed", "name, rating"),
        (3, "removed", None),
        (4, "added", None),
    ]
    assert run_export() == [(2, "changed", "name")]
    assert run_export() == []

    replica, columns = {}, ("id", "name", "rating")
    for _, change_type, *row in read_table_output(
        f"{out_dir}/changes", "delivery", "change", *columns
    ):
        replica[row[0]] = None if change_type == "removed" else tuple(row)
    assert list(filter(None, replica.values())) == read_table_output(
        f"{data_dir}/catalog", *columns
    )


def test_change_detection_does_not_shuffle(spark, games, out_dir):
    catalog = open_catalog(spark, out_dir, games((1, "a", 1.0)))
    export_changes(spark, out_dir, out_dir)
    delivered_digests = deliveries._open_delivered_digests(spark, out_dir)
    plan = get_executed_plan(detect_changes(delivered_digests.read(), catalog.read()))
    assert "FullOuter" in plan and "Exchange" not in plan


def test_detects_key_violations_from_any_writer(spark, games, out_dir):
    catalog = open_catalog(
        spark, out_dir, games((1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0))
    )
    assert verify_catalog_keys(spark, out_dir).isEmpty()
    open_archive(spark, out_dir).append(catalog.read().filter("id = 3"))
    games((2, "again", 2.0), (None, "lost", 0.0)).write.parquet(
        f"{out_dir}/catalog", "append"
    )
    assert collect_sorted_rows(verify_catalog_keys(spark, out_dir)) == [
        (None, "no_id", 1, 0),
        (2, "repeated", 2, 0),
        (3, "also_archived", 1, 1),
    ]
