"""Test that streaming output is independent of arrival order and job interruptions."""

import random
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gameshelf.jobs import JOBS
from gameshelf.sources.store import ParquetTable
from gameshelf.streaming.batches import day_partition, read_time_window
from gameshelf.streaming.monitoring import stream_failure_bursts
from tests import awkward
from tests.helpers import (
    append_input_file,
    assert_matches_statement,
    timestamp_at,
    list_data_files,
    make_detail_response,
    collect_sorted_rows,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMING_INPUT_TABLES = [
    "page_responses",
    "detail_responses",
    "snapshot_files",
    "snapshot_records",
]


def _stop_after_write(job, num_writes):
    """Run ``job`` and fail it after ``num_writes`` writes, before the micro-batch is committed."""
    write_counter = count(1)

    def inject_failure(write_fn):
        def write_then_maybe_fail(*args, **kwargs):
            write_fn(*args, **kwargs)
            if next(write_counter) == num_writes:
                raise InterruptedError("made-up stop")

        return write_then_maybe_fail

    with pytest.MonkeyPatch.context() as patch:
        for name in ("append", "upsert"):
            patch.setattr(
                ParquetTable, name, inject_failure(getattr(ParquetTable, name))
            )
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            job()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_arrival_order_and_restarts_do_not_affect_output(
    spark, tmp_path, out_dir, name
):
    rng = random.Random(4)
    rows_by_table = {
        t: rng.sample(awkward.TABLES[t], len(awkward.TABLES[t]))
        for t in STREAMING_INPUT_TABLES
    }
    data_dir = str(tmp_path / "data")
    append_input_file(data_dir, "games", awkward.GAMES)
    append_input_file(data_dir, "harvest_runs", awkward.RUNS)

    def append_batch(batch_index):
        for table in STREAMING_INPUT_TABLES:
            append_input_file(data_dir, table, rows_by_table[table][batch_index::4])

    def run_job():
        return JOBS[name](spark, data_dir, out_dir, files_per_batch=1)

    append_batch(0)
    run_job()
    append_batch(1)
    _stop_after_write(run_job, 1)
    append_batch(2)
    _stop_after_write(run_job, 2)
    append_batch(3)
    for table in ("page_responses", "detail_responses"):
        append_input_file(data_dir, table, rows_by_table[table][::4])
    assert_matches_statement(run_job(), name, data_dir)


def test_late_failure_merges_two_bursts(spark, tmp_path, out_dir):
    def make_failures(*seconds):
        return [
            make_detail_response(1, second % 2, None, status=500, when=second)
            for second in seconds
        ]

    data_dir = write_tables(
        tmp_path, detail_responses=make_failures(*range(5), *range(24, 29))
    )
    assert stream_failure_bursts(spark, data_dir, out_dir).count() == 2
    append_input_file(data_dir, "detail_responses", make_failures(14))
    assert collect_sorted_rows(stream_failure_bursts(spark, data_dir, out_dir)) == [
        (1, timestamp_at(0), timestamp_at(28), 11, 2)
    ]


def test_all_streams_can_share_one_output_directory(spark, awkward_dir, out_dir):
    for name in STREAMING_JOBS:
        assert_matches_statement(
            JOBS[name](spark, awkward_dir, out_dir), name, awkward_dir
        )


def test_late_row_lookup_reads_only_affected_day_partitions(spark, out_dir):
    def make_timestamps_df(*seconds):
        return spark.createDataFrame(
            [(timestamp_at(second),) for second in seconds], "time TIMESTAMP"
        )

    day = 86_400
    table = ParquetTable(
        spark, out_dir, {"time": "TIMESTAMP"}, partition=day_partition("time")
    ).create()
    table.append(
        make_timestamps_df(
            *(index * day + second for index in range(30) for second in (-5, 0, 600))
        )
    )
    for index, file in enumerate(list_data_files(out_dir)):
        if index not in (1, 2, 28, 29):
            file.write_text("spoilt for the test, so that opening it would fail")
    window_df = read_time_window(
        table,
        "time",
        make_timestamps_df(day, 28 * day),
        "time",
        after=timedelta(minutes=10),
    )
    assert collect_sorted_rows(window_df) == [
        (timestamp_at(s),) for s in (day, day + 600, 28 * day, 28 * day + 600)
    ]
    assert len(list_data_files(out_dir)) == 31
