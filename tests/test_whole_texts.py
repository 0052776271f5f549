"""Test that strings exceeding the default JSON and CSV reader limits are not truncated."""

from gameshelf.plans.exporting.end_to_end import wide_harvest_to_export
from gameshelf.plans.harvesting.harvest import harvest_narrow
from tests.helpers import (
    make_detail_response,
    make_listing,
    page,
    collect_sorted_rows,
    run,
    write_tables,
)

LARGE_TEXT_LENGTH = 21_000_000


def test_large_description_is_not_truncated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        harvest_runs=[run(1)],
        page_responses=[page(1, 1, make_listing(7))],
        detail_responses=[
            make_detail_response(
                1, 7, {"description": "end".rjust(LARGE_TEXT_LENGTH, "x")}
            )
        ],
    )
    for job in (harvest_narrow, wide_harvest_to_export):
        length_and_suffix_df = job(spark, data_dir).selectExpr(
            "length(description)", "right(description, 4)"
        )
        assert collect_sorted_rows(length_and_suffix_df) == [
            (LARGE_TEXT_LENGTH, "xend")
        ]
