"""Tests for record flattening and the record report."""

from pyspark.sql.functions import col

from gameshelf.functions.catalog import join_names, split_names, year_text
from gameshelf.plans.loading.records import record_report
from tests.helpers import (
    evaluate_column_function,
    make_record,
    collect_sorted_rows,
    read_text_output,
    write_tables,
)

TWELFTH_REPORT = """\
┌────┐
│ 12 │
└────┘
Game ID: 7
Slug: red-widget-7
Name: Red Widget
Date Released: 2013-09-17
Year Released: 2013
Background Image: None
Rating: 4.5
Metacritic: None
Playtime: 12
Platforms: PC, PlayStation
Genres: Action
Description: One Two"""


def test_year_text_returns_unvalidated_text_before_first_hyphen(spark):
    released = ["2013-09-17", "2013", "TBA", "-5", " 7 -", "", None]
    assert evaluate_column_function(spark, year_text, released) == [
        "2013",
        "2013",
        "TBA",
        "",
        " 7 ",
        None,
        None,
    ]


def test_join_names_preserves_order_duplicates_and_empty_strings(spark):
    name_lists = [["RPG", None, "Action", "RPG"], ["", "RPG"], [None], [], None]
    joined = evaluate_column_function(spark, join_names, name_lists, "ARRAY<STRING>")
    assert joined == ["RPG, Action, RPG", ", RPG", "", "", ""]


def test_split_names_deduplicates_without_trimming(spark):
    joined = ["B, A, B, , a, A ", "A,B", "", None]
    assert evaluate_column_function(spark, split_names, joined) == [
        ["B", "A", "a", "A "],
        ["A,B"],
        [],
        [],
    ]


def test_ratings_cast_to_shortest_decimal_string(spark):
    ratings = [hundredths / 100 for hundredths in range(-100, 4600)] + [
        0.001,
        0.1 + 0.2,
        1e6,
    ]
    formatted = evaluate_column_function(
        spark, lambda rating: rating.cast("string"), ratings, "DOUBLE"
    )
    assert formatted == list(map(repr, ratings))


def test_record_report_format(spark, tmp_path):
    twelfth_record = make_record(
        1,
        40,
        7,
        slug="red-widget-7",
        name="Red Widget",
        released="2013-09-17",
        rating=4.5,
        playtime=12,
        parent_platforms=[
            {"platform": {"name": name}} for name in ("PC", "PlayStation")
        ],
        genres=[{"name": "Action"}],
        description="<p>One</p>\n<p>Two</p>",
    )
    records = [twelfth_record, *(make_record(1, pos, 7) for pos in range(11))]
    reports_df = record_report(spark, write_tables(tmp_path, snapshot_records=records))
    assert collect_sorted_rows(reports_df.filter(col("ingest_seq") == 12)) == [
        (1, 12, TWELFTH_REPORT)
    ]


def test_report_files_list_snapshots_in_order(spark, sample_dir, out_dir):
    expected = "".join(
        f"Snapshot {snapshot_id}\n" * (ingest_seq == 1) + f"{report}\n\n\n"
        for snapshot_id, ingest_seq, report in collect_sorted_rows(
            record_report(spark, sample_dir, out_dir)
        )
    )
    assert read_text_output(f"{out_dir}/report") == expected
