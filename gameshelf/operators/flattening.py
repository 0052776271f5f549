"""Flatten nested records into the catalog's twelve columns and format them as a text report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    repeat,
)

from gameshelf.functions.catalog import join_names, year_text
from gameshelf.functions.evaluation import column_or_name
from gameshelf.functions.markup import clean_text
from gameshelf.operators.joins import semi_join
from gameshelf.operators.ordering import with_row_number
from gameshelf.schemas import GAMES
from gameshelf.scratch import stage

# The report label for each column, in display order.
REPORT_LABELS = {
    "id": "Game ID",
    "slug": "Slug",
    "name": "Name",
    "datereleased": "Date Released",
    "yearreleased": "Year Released",
    "background_image": "Background Image",
    "rating": "Rating",
    "metacritic": "Metacritic",
    "playtime": "Playtime",
    "platforms": "Platforms",
    "genres": "Genres",
    "description": "Description",
}
REPORT_NULL = "None"
REPORT_BOX = "┌%1$s┐\n│ %2$s │\n└%1$s┘"
REPORT_RULE = "─"


def number_records(records: DataFrame) -> DataFrame:
    """Add ``ingest_seq``, which numbers each snapshot's records 1..N by their unique ``pos``.

    ``pos`` is almost always contiguous from 0. Those snapshots are numbered directly from it,
    and only snapshots with gaps are shuffled.
    """
    gap_flags = records.groupBy("snapshot_id").agg(
        expr("min(pos) != 0 OR max(pos) != count(*) - 1 AS has_gaps")
    )
    gapped_snapshots = stage(gap_flags.filter("has_gaps").select("snapshot_id"))
    numbered = records.withColumn("ingest_seq", expr("pos + 1L"))
    if gapped_snapshots.isEmpty():
        return numbered
    gapped_records = stage(semi_join(records, gapped_snapshots, "snapshot_id"))
    renumbered = with_row_number(
        gapped_records, "ingest_seq", ["pos"], within=["snapshot_id"]
    )
    return numbered.join(gapped_snapshots, "snapshot_id", "left_anti").unionByName(
        renumbered
    )


def flatten(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` followed by the flattened catalog columns. No rows are dropped."""
    derived = {
        "datereleased": col("released"),
        "yearreleased": year_text("released"),
        "platforms": join_names("parent_platforms.platform.name"),
        "genres": join_names("genres.name"),
        "description": clean_text("description"),
    }
    return records.select(
        *keep_cols, *(derived[c].alias(c) if c in derived else c for c in GAMES)
    )


@column_or_name
def report_text(number: Column) -> Column:
    """Format a flat record as text: its number in a box, then one labelled line per column."""
    digits = number.cast("string")
    box = format_string(
        REPORT_BOX, repeat(lit(REPORT_RULE), length(digits) + 2), digits
    )
    lines = (
        expr(f"concat('{label}: ', coalesce(string({column}), '{REPORT_NULL}'))")
        for column, label in REPORT_LABELS.items()
    )
    return concat_ws("\n", box, *lines)
