"""Tests that validate exports as a downstream consumer would read them."""

import csv
import random
from pathlib import Path

import pytest

from gameshelf.operators import selection
from gameshelf.plans.exporting import end_to_end, export
from gameshelf.schemas import GAMES
from gameshelf.sources.catalog import open_catalog
from gameshelf.sources.csv_files import read_csv
from gameshelf.sources.tables import read_table
from tests import awkward
from tests.helpers import (
    assert_matches_statement,
    list_data_files,
    make_game,
    make_listing,
    page,
    collect_sorted_rows,
    run,
    read_table_output,
    write_tables,
)


def _read_csv_files(directory):
    csv.field_size_limit(2**30)
    for path in list_data_files(directory):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.DictReader(file))


def test_files_contain_consecutive_rows_within_record_limit(spark, sample_dir, out_dir):
    row_count = export.export_catalog(
        spark, sample_dir, out_dir, records_per_file=250
    ).count()
    rows_by_file = list(_read_csv_files(f"{out_dir}/export"))
    assert max(map(len, rows_by_file)) == 250
    assert all(list(rows[0]) == ["row_no", *GAMES] for rows in rows_by_file)
    assert [int(row["row_no"]) for rows in rows_by_file for row in rows] == list(
        range(1, row_count + 1)
    )


def test_export_preserves_edge_case_text_and_writes_null_as_empty(
    spark, awkward_dir, out_dir
):
    export.export_catalog(spark, awkward_dir, out_dir)
    (rows,) = _read_csv_files(f"{out_dir}/export")
    assert [row["name"] for row in rows] == [
        row.get("name") or "" for row in awkward.GAMES
    ]


def test_random_text_round_trips(spark, tmp_path):
    rng = random.Random(1)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "'",
        "\0",
        "a",
        "é",
        "\N{GAME DIE}",
    ]

    def make_random_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(6)))

    games = [
        make_game(
            n,
            slug=make_random_text(),
            name=make_random_text(),
            description=make_random_text(),
        )
        for n in range(5000)
    ]
    data_dir = write_tables(tmp_path, games=games)
    assert_matches_statement(
        export.export_round_trip(spark, data_dir), "export_round_trip", data_dir
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content", ["name,id\n1,1\n", "id,name\nx,a\n", "id,name\n1\n", "id,name\n1,a,b\n"]
)
def test_read_csv_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, content
):
    (tmp_path / "part-0.csv").write_text(content)
    with pytest.raises(Exception, match="header does not conform|MALFORMED"):
        read_csv(spark, str(tmp_path), {"id": "BIGINT", "name": "STRING"}).collect()


def test_platform_filter_matches_wildcard_characters_literally(spark, tmp_path):
    platforms = ["a%b", "a_b", "a.b", "axb", "A\\E(B", "Éa", "éa"]
    data_dir = write_tables(
        tmp_path, games=[make_game(n, platforms=p) for n, p in enumerate(platforms)]
    )
    games_df = read_table(spark, data_dir, "games")
    for term, expected in {
        "%": "a%b",
        "A_": "a_b",
        ".": "a.b",
        "\\e(": "A\\E(B",
        "éA": "éa",
    }.items():
        assert collect_sorted_rows(
            selection.filter_by_platform(games_df, term), "platforms"
        ) == [(expected,)]


def test_export_partitions_by_platform_and_removes_stale_partitions(
    spark, awkward_dir, out_dir, tmp_path
):
    counts_df = (
        export.export_per_platform(spark, awkward_dir, out_dir)
        .groupBy("platform")
        .count()
    )
    row_numbers = [
        [int(row["row_no"]) for rows in _read_csv_files(partition_dir) for row in rows]
        for partition_dir in Path(out_dir, "export").glob("platform=*")
    ]
    assert sorted(row_numbers) == [
        list(range(1, count + 1))
        for (count,) in collect_sorted_rows(counts_df, "count")
    ]

    data_dir = write_tables(tmp_path, games=[make_game(1, platforms="New Box")])
    export.export_per_platform(spark, data_dir, out_dir)
    assert [path.name for path in Path(out_dir, "export").glob("p*")] == [
        "platform=new-box"
    ]


def test_export_refuses_to_overwrite_unrelated_files(spark, empty_dir, out_dir):
    export.export_catalog(spark, empty_dir, out_dir)
    notes_path = Path(out_dir, "export", "notes.txt")
    notes_path.write_text("mine")
    with pytest.raises(FileExistsError):
        export.export_catalog(spark, empty_dir, out_dir)
    assert notes_path.read_text() == "mine"


def test_end_to_end_writes_summary_counts(spark, awkward_dir, out_dir):
    exported_count = end_to_end.wide_harvest_to_export(
        spark, awkward_dir, out_dir
    ).count()
    summary = read_table_output(f"{out_dir}/summary", "harvested", "stored", "exported")
    assert summary == [(36, exported_count, exported_count)]


def test_subsequent_run_adds_to_existing_catalog(spark, tmp_path):
    for game_id in (1, 2):
        data_dir = write_tables(
            tmp_path / f"data{game_id}",
            harvest_runs=[run(1)],
            page_responses=[page(1, 1, make_listing(game_id))],
        )
        out_dir = str(tmp_path / f"pass{game_id}")
        catalog_dir = str(tmp_path / "store")
        exported_df = end_to_end.wide_harvest_to_export(
            spark, data_dir, out_dir, catalog_dir
        )
    assert collect_sorted_rows(exported_df, "row_no", "id") == [(1, 1), (2, 2)]


def test_end_to_end_resumes_after_last_completed_stage(spark, awkward_dir, out_dir):
    def interrupt(*_):
        raise InterruptedError

    def run_with_failing_stages(*stages):
        with pytest.MonkeyPatch.context() as patch:
            for stage in stages:
                patch.setattr(f"gameshelf.plans.{stage}", interrupt)
            return end_to_end.narrow_harvest_to_export(spark, awkward_dir, out_dir)

    harvest_stage = "harvesting.harvest.save_narrow_harvest"
    load_stage = "loading.load.records_to_insert"
    with pytest.raises(InterruptedError):
        run_with_failing_stages(load_stage)
    with pytest.raises(InterruptedError):
        run_with_failing_stages(harvest_stage, "exporting.end_to_end.write_csv")
    exported_df = run_with_failing_stages(harvest_stage, load_stage)
    assert_matches_statement(exported_df, "narrow_harvest_to_export", awkward_dir)
    catalog_df = open_catalog(spark, out_dir).read()
    assert (awkward.LARGE_ID, "") in collect_sorted_rows(catalog_df, "id", "platforms")
