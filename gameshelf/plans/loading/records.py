"""Number, flatten and clean records the same way the loader does."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from gameshelf.functions.markup import clean_text
from gameshelf.operators.flattening import flatten, number_records, report_text
from gameshelf.operators.ordering import with_row_number
from gameshelf.schemas import SNAPSHOT_POSITION
from gameshelf.scratch import checkpoint, output_folder
from gameshelf.sources.reports import write_report
from gameshelf.sources.tables import read_table


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each HTML description to a single line of plain text.

    Strips markup, scripts and styles, decodes entities, removes encoding artifacts and collapses
    whitespace, in that order.
    """
    description = clean_text("description").alias("description")
    records = read_table(spark, data_dir, "snapshot_records")
    return records.select(*SNAPSHOT_POSITION, "id", description)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each snapshot's records and flatten them to the twelve-column catalog schema.

    Extracts the release year, converts platforms and genres to comma-separated names, and converts
    the description to plain text. Duplicate and null ids are preserved.
    """
    numbered = number_records(read_table(spark, data_dir, "snapshot_records"))
    return flatten(numbered, *SNAPSHOT_POSITION, "ingest_seq")


def record_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a readable ``report`` of all records, including duplicates, for manual review."""
    records = read_table(spark, data_dir, "snapshot_records")
    numbered = with_row_number(records, "ingest_seq", ["pos"], within=["snapshot_id"])
    key_cols = ("snapshot_id", "ingest_seq")
    report_col = report_text("ingest_seq").alias("report")
    reports = checkpoint(flatten(numbered, *key_cols).select(*key_cols, report_col))
    heading = format_string("Snapshot %s", "snapshot_id")
    write_report(reports, f"{output_folder(spark, out_dir)}/report", heading)
    return reports
