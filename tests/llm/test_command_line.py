import pytest

from gameshelf import cli
from gameshelf.llm import jobs
from gameshelf.llm.__main__ import JOBS
from tests.helpers import read_table_output


def test_cli_options_are_passed_to_job(spark, sample_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["shard_documents", sample_dir, "--shards", "3", "--result-dir", out_dir], JOBS
    )
    assert set(read_table_output(out_dir, "shard")) == {(0,), (1,), (2,)}


def test_pseudonymisation_exits_when_key_is_missing(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv(jobs.KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=jobs.KEY_ENV_VAR):
        cli.main(["pseudonymise_documents", sample_dir], JOBS)
