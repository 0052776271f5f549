"""Tests for the command-line interface."""

import pytest

from gameshelf import cli
from tests.helpers import SECTION_URL, read_table_output, read_text_output


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_are_passed_to_the_job(awkward_dir, out_dir, capsys):
    cli.main(
        [
            "export_platform_catalog",
            awkward_dir,
            "--out-dir",
            out_dir,
            "--platform",
            "WEB",
        ]
    )
    assert [line[:4] for line in read_text_output(out_dir).splitlines()] == [
        "row_",
        "1,21",
        "2,23",
    ]
    assert "PC, Web" in capsys.readouterr().out


def test_loaded_catalog_can_be_exported(tmp_path, out_dir):
    (tmp_path / "games.json").write_text(
        '[{"id": 9, "slug": "nine"}, {"id": 4, "slug": "four"}]'
    )
    catalog_dir = str(tmp_path / "store")
    cli.main(["load_snapshot_folder", str(tmp_path), "--out-dir", catalog_dir])
    cli.main(["export_catalog", catalog_dir, "--out-dir", out_dir])
    assert [line[:8] for line in read_text_output(out_dir).splitlines()[1:]] == [
        "1,4,four",
        "2,9,nine",
    ]


def test_add_run_assigns_sequential_ids(out_dir):
    cli.main(["add_run", out_dir, "--base-url", SECTION_URL])
    cli.main(["add_run", out_dir, "--base-url", SECTION_URL, "--first-page", "8"])
    runs = read_table_output(
        f"{out_dir}/harvest_runs.parquet", "run_id", "first_page", "page_size"
    )
    assert runs == [(1, 1, 20), (2, 8, 20)]


def test_result_is_written_to_result_dir(awkward_dir, out_dir):
    cli.main(
        [
            "catalog_search",
            awkward_dir,
            "--terms",
            "guilds",
            "ragon",
            "--result-dir",
            out_dir,
        ]
    )
    assert read_table_output(out_dir, "id", "hits") == [(8, 3)]


def test_job_that_writes_output_requires_out_dir(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["export_catalog", awkward_dir])
    assert "--out-dir" in capsys.readouterr().err
