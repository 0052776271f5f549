"""Build record snapshots from landed responses, and report failures.

The *wide* harvest keeps every listing record in full and adds a description. The *narrow* harvest
keeps eleven fields of the detail record and drops the entries whose lookup failed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    raise_error,
    when,
    zeroifnull,
)

from gameshelf.functions.evaluation import evaluate_once
from gameshelf.functions.numbers import json_integer
from gameshelf.functions.records import parse_record, typed_fields
from gameshelf.operators import listing, lookups
from gameshelf.operators.listing import LAST_PAGE
from gameshelf.plans.harvesting.listings import read_reached_pages
from gameshelf.schemas import ENTRY_POSITION
from gameshelf.scratch import checkpoint, output_folder, stage
from gameshelf.session import run_concurrently
from gameshelf.sources.snapshots import read_snapshot, write_snapshot
from gameshelf.sources.tables import read_table, save_table

_REACHED_PAGE_COLUMNS = ("run_id", "page", "status", "verdict", "game_ids")

log = logging.getLogger(__name__)


def harvest_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Save each full listing record with its description, or a placeholder explaining its absence.

    Writes the records to ``snapshot``, each run's outcome and count to ``run_report``, and failed
    pages to ``failures``. Returns the records read back from the snapshot.
    """
    out_dir = output_folder(spark, out_dir)
    save_wide_harvest(spark, data_dir, out_dir, last_page)
    snapshot = read_snapshot(spark, f"{out_dir}/snapshot", ENTRY_POSITION)
    return snapshot.withColumn(
        "raw", parse_record("record", ["id", "description"])
    ).select(
        *ENTRY_POSITION,
        json_integer("raw.id").alias("game_id"),
        *typed_fields("raw", ["description"]),
        "record",
    )


def harvest_narrow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Save the eleven detail fields of every listed game whose lookup succeeded.

    Writes the records to ``snapshot``, each run's outcome and count to ``run_report``, and failed
    pages and lookups to ``failures``. Returns the records read back from the snapshot.
    """
    out_dir = output_folder(spark, out_dir)
    save_narrow_harvest(spark, data_dir, out_dir, last_page)
    return read_harvest(spark, f"{out_dir}/snapshot")


def failure_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Write every page that interrupted a run and every entry without details to ``failures``.

    ``reason`` is 'missing' (no response), 'failed' (non-200 status), 'unreadable' (not a JSON
    object) or 'no_id'. Reaching the end of a listing is not a failure.
    """
    reached_pages = checkpoint(
        read_reached_pages(spark, data_dir, last_page).select(*_REACHED_PAGE_COLUMNS)
    )
    resume_points = listing.resume_points(
        read_table(spark, data_dir, "harvest_runs"), reached_pages, last_page
    )
    responses = lookups.latest_parsed_responses(
        read_table(spark, data_dir, "detail_responses"), []
    )
    lookup_results = lookups.join_responses(
        listing.explode_ids(reached_pages), responses
    )
    failures = lookups.failed_pages(resume_points).unionByName(
        lookups.failed_lookups(lookup_results)
    )
    return save_table(failures, f"{output_folder(spark, out_dir)}/failures")


def harvest_counts(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Count each run's wide and narrow records, with a breakdown by description state.

    Runs without entries are included. Narrow records and failed lookups sum to the wide count,
    and the four description states sum to the narrow count.
    """
    return lookups.count_harvests(
        read_table(spark, data_dir, "harvest_runs"),
        listing.explode_ids(read_reached_pages(spark, data_dir, last_page)),
        read_table(spark, data_dir, "detail_responses"),
    )


def listing_detail_mismatches(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Find the entries for which the wide and narrow harvests would store different values.

    Values are compared after casting, so 92 and "92" match. ``differing_fields`` lists the
    mismatched fields.
    """
    entries = listing.explode_records(read_reached_pages(spark, data_dir, last_page))
    return lookups.find_mismatches(
        entries, read_table(spark, data_dir, "detail_responses")
    )


def save_wide_harvest(
    spark: SparkSession, data_dir: str, out_dir: str, last_page: int = LAST_PAGE
) -> None:
    """Write the output files of ``harvest_wide``."""
    reached_pages = stage(
        read_reached_pages(spark, data_dir, last_page).select(
            *_REACHED_PAGE_COLUMNS, "regular", "body"
        )
    )
    resume_points = listing.resume_points(
        read_table(spark, data_dir, "harvest_runs"), reached_pages, last_page
    )
    records = lookups.enrich_with_descriptions(
        listing.explode_records(reached_pages),
        read_table(spark, data_dir, "detail_responses"),
    )
    report = resume_points.withColumn("records", col("entries"))
    _save(records, report, lookups.failed_pages(resume_points), out_dir)


def save_narrow_harvest(
    spark: SparkSession, data_dir: str, out_dir: str, last_page: int = LAST_PAGE
) -> None:
    """Write the output files of ``harvest_narrow``."""
    runs = read_table(spark, data_dir, "harvest_runs")
    reached_pages = checkpoint(
        read_reached_pages(spark, data_dir, last_page).select(*_REACHED_PAGE_COLUMNS)
    )
    entries = stage(
        lookups.enrich_with_details(
            listing.explode_ids(reached_pages),
            read_table(spark, data_dir, "detail_responses"),
        ).select(*ENTRY_POSITION, "game_id", "status", "failure", "record")
    )
    records = entries.filter(isnull("failure"))
    record_counts = records.groupBy("run_id").agg(count("*").alias("records"))
    resume_points = listing.resume_points(runs, reached_pages, last_page)
    report = resume_points.join(record_counts, "run_id", "left").fillna(0, "records")
    failures = lookups.failed_pages(resume_points).unionByName(
        lookups.failed_lookups(entries)
    )
    _save(records, report, failures, out_dir)


def read_harvest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the position and eleven typed fields of each record in a wide or narrow snapshot.

    Raises at evaluation time if a line has no position or its record is not a JSON object.
    """
    snapshot = read_snapshot(spark, snapshot_dir, ENTRY_POSITION)
    has_position = expr(" AND ".join(f"{name} IS NOT NULL" for name in ENTRY_POSITION))
    malformed_error = raise_error(
        f"the snapshot at {snapshot_dir} has a malformed line"
    )
    raw = evaluate_once(
        coalesce(when(has_position, parse_record("record")), malformed_error)
    )
    return snapshot.withColumn("raw", raw).select(*ENTRY_POSITION, *typed_fields("raw"))


def _save(
    records: DataFrame, report: DataFrame, failures: DataFrame, out_dir: str
) -> None:
    report, *_ = run_concurrently(
        records.sparkSession,
        lambda: save_table(report, f"{out_dir}/run_report"),
        lambda: save_table(failures, f"{out_dir}/failures"),
        lambda: write_snapshot(records, f"{out_dir}/snapshot", ENTRY_POSITION),
    )
    if log.isEnabledFor(logging.INFO):
        totals = report.agg(zeroifnull(F.sum("records")), count("resume_page")).first()
        log.info("harvested %s records and %s runs broke off, see %s", *totals, out_dir)
