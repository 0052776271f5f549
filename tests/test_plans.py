"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from gameshelf.jobs import JOBS
from tests.helpers import get_executed_plan


def _get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", ",".join(scans)))


@pytest.mark.parametrize(
    "name",
    ["flatten_records", "harvest_counts", "load_audit", "similar_games_by_genre"],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_hot_keys_are_reduced_before_the_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["harvest_counts"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[run_id#\d+L, request_id.*Partial", plan)


def test_filtering_on_verdict_does_not_reparse_files(spark, sample_dir):
    plan = get_executed_plan(JOBS["type_misfits"](spark, sample_dir))
    assert plan.count("StructField(rating,VariantType") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("approx_most_fetched", {"request_id"}),
        ("approx_distinct_games", {"request_id", "fetched_at"}),
        ("platform_share_by_year", {"platforms", "yearreleased"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert (
        _get_scanned_columns(get_executed_plan(JOBS[name](spark, sample_dir)))
        == columns
    )


def test_comparing_games_never_reads_descriptions(spark, sample_dir):
    columns = _get_scanned_columns(
        get_executed_plan(JOBS["ignored_changes"](spark, sample_dir))
    )
    assert "rating" in columns and "description" not in columns
