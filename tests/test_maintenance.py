"""Tests for incremental catalog maintenance and schema evolution."""

import pytest

from gameshelf.plans.loading import maintenance
from gameshelf.plans.loading.load import load_catalog
from gameshelf.plans.loading.maintenance import maintain_catalog
from gameshelf.plans.loading.upkeep import (
    add_catalog_columns,
    compact_catalog,
    refresh_catalog,
    retire_withdrawn_games,
)
from gameshelf.sources.store import ParquetTable
from tests.helpers import (
    append_input_file,
    make_detail_response,
    make_game,
    make_record,
    collect_sorted_rows,
    make_snapshot_file,
    read_table_output,
    write_tables,
)

DISPLAY_COLUMNS = ("id", "name", "description")


def stop(*_):
    raise InterruptedError("made-up stop")


def test_maintenance_resumes_from_every_stage_and_ingests_new_data(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        games=[
            make_game(1, name="stored"),
            make_game(2, name="going", description="own"),
        ],
        snapshot_files=[
            make_snapshot_file(
                1, [{"id": 1, "name": "ignored"}, {"name": "keyless"}, {"name": "too"}]
            ),
            make_snapshot_file(2, None),
        ],
        snapshot_records=[
            make_record(1, 0, 3, name="renamed"),
            make_record(1, 1, None),
        ],
        detail_responses=[
            make_detail_response(1, 3, {"description": "<p>found</p>"}),
            make_detail_response(1, 3, None, 404, when=1),
            make_detail_response(1, 2, None, 404),
        ],
    )

    def read_stored_rows(table="catalog"):
        return read_table_output(f"{out_dir}/{table}", *DISPLAY_COLUMNS)

    def run_until_interrupted(target, step):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, step, stop)
            maintain_catalog(spark, data_dir, out_dir)
        return read_stored_rows()

    game_1 = (1, "stored", None)
    game_2 = (2, "going", "own")
    game_4 = (4, "too", None)
    game_3 = (3, "renamed", "found")
    with pytest.MonkeyPatch.context() as rerun_guard:
        assert run_until_interrupted(maintenance, "add_files") == [game_1, game_2]
        assert run_until_interrupted(maintenance, "merge_records") == [
            game_1,
            game_2,
            (3, "keyless", None),
            game_4,
        ]
        rerun_guard.setattr(maintenance, "load_new_files", pytest.fail)
        assert run_until_interrupted(maintenance, "repair_descriptions")[2] == (
            3,
            "renamed",
            None,
        )
        assert read_stored_rows("archive") == []
        rerun_guard.setattr(maintenance, "merge_records", pytest.fail)
        assert run_until_interrupted(ParquetTable, "remove") == [
            game_1,
            game_2,
            game_3,
            game_4,
        ]
        rerun_guard.setattr(maintenance, "repair_descriptions", pytest.fail)
        for _ in range(2):
            result = collect_sorted_rows(
                maintain_catalog(spark, data_dir, out_dir), *DISPLAY_COLUMNS, "archived"
            )
            assert result == [
                (*game_1, False),
                (*game_2, True),
                (*game_3, True),
                (*game_4, False),
            ]
            rerun_guard.setattr(maintenance, "retire_games", pytest.fail)
    assert (read_stored_rows(), read_stored_rows("archive")) == (
        [game_1, game_4],
        [game_2, game_3],
    )
    assert read_table_output(f"{out_dir}/quarantine", "file_id", "verdict") == [
        (2, "missing")
    ]
    assert read_table_output(f"{out_dir}/without_id", "snapshot_id", "pos") == [(1, 1)]

    append_input_file(
        data_dir, "snapshot_files", [make_snapshot_file(3, [{"name": "later"}])]
    )
    append_input_file(
        data_dir, "detail_responses", [make_detail_response(2, 3, {}, when=2)]
    )
    maintain_catalog(spark, data_dir, out_dir)
    assert (read_stored_rows(), read_stored_rows("archive")) == (
        [game_1, game_3, game_4, (5, "later", None)],
        [game_2],
    )


def test_retired_game_id_is_not_reused(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        games=[make_game(1, name="stays"), make_game(2, name="withdrawn")],
        snapshot_files=[make_snapshot_file(1, [{"name": "keyless"}])],
        detail_responses=[make_detail_response(1, 2, None, 404)],
    )
    retire_withdrawn_games(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        maintain_catalog(spark, data_dir, out_dir), "id", "name", "archived"
    ) == [
        (1, "stays", False),
        (2, "withdrawn", True),
        (3, "keyless", False),
    ]


def test_added_columns_use_latest_provided_value(spark, tmp_path):
    full_body = '{"ratings_count": 5, "website": " a\\u00e9 ", "age_rating": 12}'
    cases = {
        "{}": (5, " aé ", 12),
        '{"ratings_count": null, "website": "", "Age_Rating": 1}': (None, "", 12),
        '{"ratings_count": "92.0", "website": 7, "age_rating": {"from": "16"}}': (
            92,
            None,
            16,
        ),
        '{"website": 1e40, "age_rating": {"from": 1, "from": 9007199254740993.0}}': (
            (5, None, 2**53 + 1)
        ),
        '{"website": {"a": "b"}, "age_rating": "{\\"from\\": 3}"}': (5, None, None),
        '{"ratings_count": 1, "ratings_count": 2.5, "age_rating": {"to": 3}}': (
            None,
            " aé ",
            None,
        ),
        '{"ratings_count": {"from": 4}, "website": null, "website": "null"}': (
            None,
            "null",
            12,
        ),
        '{"ratings_count": 6': (5, " aé ", 12),
        '[{"ratings_count": 6}]': (5, " aé ", 12),
    }
    responses = [
        make_detail_response(1, n, body)
        for n, later_body in enumerate(cases)
        for body in (full_body, later_body)
    ]
    responses += [
        make_detail_response(2, 0, {"website": "error"}, 404, when=9),
        make_detail_response(2, 99, full_body),
    ]
    games = [make_game(game_id) for game_id in range(len(cases) + 1)]
    data_dir = write_tables(tmp_path, games=games, detail_responses=responses * 2)
    rows = collect_sorted_rows(add_catalog_columns(spark, data_dir))
    assert [row[-3:] for row in rows] == [*cases.values(), (None, None, None)]


def test_added_column_survives_catalog_updates_and_can_be_backfilled(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        games=[make_game(1, name="old")],
        snapshot_files=[make_snapshot_file(1, [{"id": 2}])],
        snapshot_records=[make_record(1, 0, 1, name="new")],
        detail_responses=[
            make_detail_response(1, game_id, {"order": 0.5 * game_id})
            for game_id in (1, 2)
        ],
    )

    def read_stored_rows():
        return read_table_output(f"{out_dir}/catalog", "id", "name", "order")

    add_catalog_columns(spark, data_dir, out_dir, ["order:number"])
    load_catalog(spark, data_dir, out_dir)
    assert read_stored_rows() == [(1, "old", 0.5), (2, None, None)]
    refresh_catalog(spark, data_dir, out_dir)
    compact_catalog(spark, out_dir)
    assert read_stored_rows() == [(1, "new", 0.5), (2, None, None)]
    add_catalog_columns(spark, data_dir, out_dir, ["order:number"])
    assert read_stored_rows() == [(1, "new", 0.5), (2, None, 1.0)]


@pytest.mark.parametrize(
    "columns", [[], ["Name:text"], ["a:text", "A:text"], ["a"], ["a b:text"]]
)
def test_invalid_column_specs_are_rejected(spark, empty_dir, columns):
    with pytest.raises(ValueError):
        add_catalog_columns(spark, empty_dir, columns=columns)
