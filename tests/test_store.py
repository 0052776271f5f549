"""Test persistent Parquet tables and scratch storage."""

import re
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error

from gameshelf import scratch
from gameshelf.operators.loading import deduplicate_new_records
from gameshelf.session import overriding
from gameshelf.sources import folders, store
from gameshelf.sources.catalog import read_for_join
from gameshelf.sources.store import ParquetTable, Partition
from tests.helpers import (
    list_data_files,
    get_executed_plan,
    collect_sorted_rows,
    read_table_output,
)

COLUMNS = {"id": "BIGINT", "name": "STRING"}


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "it's 100% a table")


@pytest.fixture
def open_table(spark, out_dir):
    def get_or_create_table(seed=None, **table_options):
        return ParquetTable(spark, out_dir, COLUMNS, ["id"], **table_options).create(
            seed
        )

    return get_or_create_table


@pytest.fixture
def frame(spark):
    def make_df(*rows):
        values = ", ".join(f"({key}L, '{name}')" for key, name in rows)
        return spark.sql(f"SELECT * FROM VALUES {values} AS rows(id, name)")

    return make_df


@pytest.fixture
def plainly(out_dir):
    """Return a function that reads the table's rows without Spark or this library."""
    return lambda: read_table_output(out_dir, *COLUMNS)


def test_rows_persist_after_table_is_dropped_from_session_catalog(
    spark, open_table, frame
):
    open_table(frame((1, "a")))
    for table in spark.sql("SHOW TABLES LIKE 'gameshelf_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert collect_sorted_rows(open_table(frame((2, "b"))).read()) == [(1, "a")]


def test_empty_table_is_readable_as_plain_parquet(
    spark, open_table, frame, out_dir, plainly
):
    assert not ParquetTable(spark, out_dir, COLUMNS).exists()
    assert collect_sorted_rows(open_table().read()) == plainly() == []
    assert collect_sorted_rows(open_table(frame((1, "a"))).read()) == []
    assert spark.read.parquet(out_dir).dtypes == [("id", "bigint"), ("name", "string")]


def test_existing_external_files_are_imported(open_table, frame, out_dir, plainly):
    frame((1, "a"), (2, "b")).write.parquet(out_dir)
    external_files = {file.name for file in list_data_files(out_dir)}
    open_table(frame((9, "unused"))).upsert(frame((2, "c")))
    assert plainly() == [(1, "a"), (2, "c")]
    assert {file.name for file in list_data_files(f"{out_dir}.work")} == external_files


def test_externally_appended_rows_are_bucketed(spark, open_table, frame, out_dir):
    open_table(frame((1, "a")))
    frame((2, "b")).write.parquet(out_dir, "append")
    reader = ParquetTable(spark, out_dir, COLUMNS, ["id"])
    assert collect_sorted_rows(
        reader.read().filter("id = 2").groupBy("id").count()
    ) == [(2, 1)]
    records_df = spark.range(1, 4).selectExpr("id", "id AS pos")
    new_df = deduplicate_new_records(records_df, open_table().read(), ["pos"])
    assert _is_shuffle_free_join(get_executed_plan(new_df)) and collect_sorted_rows(
        new_df, "id"
    ) == [(3,)]
    assert read_table_output(out_dir, *COLUMNS) == [(1, "a"), (2, "b")]


def test_table_directory_contains_exactly_the_current_rows(
    spark, open_table, frame, out_dir, plainly
):
    table = open_table(frame((1, "a"), (2, "b")))
    table.upsert(frame((2, "c"), (3, "d"), (3, "e")))
    table.append(frame((4, "f")))
    assert plainly() == [(1, "a"), (2, "c"), (3, "d"), (3, "e"), (4, "f")]
    table.upsert(frame((3, "")).drop("name"))
    table.remove(frame((1, "")))
    current_rows = [(2, "c"), (3, None), (4, "f")]
    assert (
        plainly()
        == collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(out_dir))
        == current_rows
    )
    table.remove(frame(*current_rows))
    assert plainly() == collect_sorted_rows(spark.read.parquet(out_dir)) == []


def test_job_deletes_only_its_own_superseded_files(open_table, frame, out_dir):
    open_table(frame((1, "a")))
    existing_files = {file.name for file in list_data_files(out_dir)}
    table = open_table()
    table.upsert(frame((1, "b")))
    Path(out_dir, "_notes.txt").write_text("mine")
    table._note_usage()
    table.upsert(frame((1, "c")))
    assert {file.name for file in list_data_files(f"{out_dir}.work")} == existing_files
    assert [file.read_text() for file in Path(f"{out_dir}.work").rglob("*.txt")] == [
        "mine"
    ]


def test_labelled_append_is_idempotent_after_compaction(
    open_table, frame, out_dir, plainly
):
    open_table().append(frame((1, "a")), "batch_0")
    open_table().compact()
    open_table().append(frame((1, "again")), "batch_0")
    assert plainly() == [(1, "a")] and len(list_data_files(out_dir)) == 1


def test_failed_write_leaves_table_unchanged(open_table, frame, plainly):
    table = open_table(frame((1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            frame((2, "b")).withColumn("name", raise_error("made-up failure")), "x", 1
        )
    assert plainly() == [(1, "a")]
    open_table().append(frame((2, "b")), "x")
    assert plainly() == [(1, "a"), (2, "b")]


def test_uncommitted_files_are_not_read(open_table, frame, out_dir, plainly):
    open_table(frame((1, "a")))
    frame((2, "b")).write.parquet(f"{out_dir}.work/drafts/stopped/files")
    open_table().append(frame((3, "c")))
    assert plainly() == [(1, "a"), (3, "c")]


def _fail_at_move(fail_at, write_fn, killed):
    """Run ``write_fn``, failing move number ``fail_at`` and, if ``killed``, every later move."""
    original_move = folders.move
    move_counter = count(1)

    def move_or_fail(*args):
        if (move_number := next(move_counter)) == fail_at or (
            killed and move_number > fail_at
        ):
            raise InterruptedError("made-up stop")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_or_fail)
        write_fn()


@pytest.mark.parametrize("number", [1, 2, 3])
def test_recovers_from_interrupted_append(open_table, frame, plainly, number):
    table, rows = open_table(), [(1, "a"), (2, "b")]
    _fail_at_move(number, lambda: table.append(frame(*rows), "x", 2), killed=True)
    assert len(plainly()) == number - 1
    assert open_table().has("x") and plainly() == rows


@pytest.mark.parametrize(("number", "killed"), [(1, True), (2, False), (2, True)])
def test_recovers_from_interrupted_rewrite(
    spark, open_table, frame, out_dir, number, killed
):
    table = open_table(frame((1, "a"), (2, "b")))
    _fail_at_move(number, lambda: table.remove(frame((1, "a"))), killed)
    if (number, killed) == (2, True):
        assert collect_sorted_rows(
            ParquetTable(spark, out_dir, COLUMNS, ["id"]).read()
        ) == [(2, "b")]
    else:
        assert read_table_output(out_dir, "id") == [(1,), (2,)]
    open_table(frame((9, "unused")))
    assert read_table_output(out_dir, "id") == [(2,)]


def test_concurrent_writer_is_rejected(open_table, frame, plainly):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(frame((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(frame((2, "b")))
    assert plainly() == [(1, "a")]


def _is_shuffle_free_join(plan):
    """Return whether the bucketed scan feeds a sort-merge join with no exchange in between."""
    lines_above_scan = re.split(r"FileScan parquet spark_catalog", plan)[
        0
    ].splitlines()[:-1]
    while re.search(r"Sort \[|Filter|Project|ColumnarToRow", lines_above_scan[-1]):
        join_input = lines_above_scan.pop()
    return (
        "Sort [" in join_input and "SortMergeJoin" in plan and "Bucketed: true" in plan
    )


def test_join_does_not_shuffle_bucketed_table(spark, open_table, frame):
    table = open_table(spark.range(100))
    table.append(frame((100, "a")))
    records_df = spark.range(1_000).selectExpr(
        "id AS pos", "if(id % 3 = 0, 5, id % 103) AS id"
    )
    # The bucket count must take precedence over the session's shuffle partition count.
    with overriding(spark, {"spark.sql.shuffle.partitions": "23"}):
        new_df = deduplicate_new_records(records_df, table.read(), ["pos"])
        plan = get_executed_plan(new_df)
        assert _is_shuffle_free_join(
            get_executed_plan(table._without(table.read(), frame((5, ""))))
        )
    assert _is_shuffle_free_join(plan) and plan.index("LeftAnti") < plan.index(
        "WindowGroupLimit"
    )
    assert collect_sorted_rows(new_df, "id", "pos") == [(101, 101), (102, 205)]


def test_small_id_lookup_prunes_buckets(spark, open_table, frame, out_dir):
    table = open_table(spark.range(100))
    assert read_for_join(table, spark.range(50)).count() == 100
    for file in list_data_files(out_dir):
        if (7,) not in read_table_output(file, "id"):
            file.write_text("spoilt for the test, so that opening it would fail")
    assert collect_sorted_rows(read_for_join(table, frame((7, "")))) == [(7, None)]


def test_bucket_count_grows_with_table_size(spark, open_table, plainly, monkeypatch):
    table = open_table(spark.range(10))
    monkeypatch.setattr(store, "BUCKET_BYTES", 1_000)
    table.append(spark.range(10, 80))
    assert open_table().buckets == 64
    assert collect_sorted_rows(open_table().read().filter("id IN (3, 70)")) == [
        (3, None),
        (70, None),
    ]
    assert len(plainly()) == 80


def test_upsert_rewrites_only_affected_partitions(open_table, frame, out_dir):
    tens_partition = Partition("tens", expr("id div 10"))
    table = open_table(frame((1, "a"), (2, "b"), (11, "c")), partition=tens_partition)
    unaffected_files = list_data_files(f"{out_dir}/tens=1")
    table.upsert(frame((2, "d"), (25, "e")))
    expected = [(1, "a", 0), (2, "d", 0), (11, "c", 1), (25, "e", 2)]
    assert (
        collect_sorted_rows(table.read())
        == read_table_output(out_dir, *COLUMNS, "tens")
        == expected
    )
    assert list_data_files(f"{out_dir}/tens=1") == unaffected_files


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_root(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared"
    scratch.scratch_root(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_workspace_cleanup_deletes_only_its_own_tables(spark, frame):
    with scratch.new_workspace(spark) as workspace:
        temp_df = scratch.stage(frame((1, "a")), workspace)
        retained_df, metrics = scratch.stage_with_metrics(temp_df, rows=F.count("*"))
    assert not folders.exists(spark, workspace)
    assert (collect_sorted_rows(retained_df), metrics) == ([(1, "a")], {"rows": 1})


def test_temporary_staged_files_are_deleted_on_exit(spark, frame):
    with scratch.passing_stages(spark):
        temp_files = scratch.stage(frame((1, "a"))).inputFiles()
    retained_files = scratch.stage(frame((1, "a"))).inputFiles()
    assert [
        folders.exists(spark, files[0]) for files in (temp_files, retained_files)
    ] == [False, True]
