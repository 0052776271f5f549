"""Analyze harvested listing pages and plan follow-up runs."""

from pyspark.sql import DataFrame, SparkSession

from gameshelf.operators import listing, sections
from gameshelf.operators.listing import LAST_PAGE
from gameshelf.schemas import ENTRY_POSITION
from gameshelf.scratch import output_folder
from gameshelf.sources.catalog import read_games
from gameshelf.sources.tables import read_table, save_table


def read_reached_pages(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Read the pages reached by each run in ``data_dir``."""
    runs = read_table(spark, data_dir, "harvest_runs")
    return listing.get_reached_pages(
        runs, read_table(spark, data_dir, "page_responses"), last_page
    )


def listing_entries(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """List each run's entries in order, from its first page up to the first unusable page.

    Each entry has its run, page and 0-based position, its id (if a JSON integer), and the full
    listing record as JSON. Games listed more than once are not deduplicated.
    """
    entries = listing.explode_records(read_reached_pages(spark, data_dir, last_page))
    return entries.select(*ENTRY_POSITION, "game_id", "record")


def harvest_resume_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Return each run's progress and stop reason.

    Writes the result to ``resume_points``, and the settings needed to restart interrupted runs to
    ``runs_to_resume``.
    """
    out_dir = output_folder(spark, out_dir)
    runs = read_table(spark, data_dir, "harvest_runs")
    resume_points = listing.resume_points(
        runs, read_reached_pages(spark, data_dir, last_page), last_page
    )
    resume_points = save_table(resume_points, f"{out_dir}/resume_points")
    save_table(listing.runs_to_resume(runs, resume_points), f"{out_dir}/runs_to_resume")
    return resume_points


def stitch_resumed_runs(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Concatenate each section's runs into one numbered listing, and flag duplicate games.

    Runs are ordered by start time. No rows are dropped: ``is_repeat`` flags games already listed
    in the section, which shows how much resumed runs overlap.
    """
    return sections.merge_run_listings(read_reached_pages(spark, data_dir, last_page))


def page_coverage_gaps(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Find gaps in each section's page coverage caused by start offsets and early stops.

    Each row is a range of missing pages below the highest harvested page. Page numbers are not
    comparable across page sizes, so each size is evaluated separately.
    """
    return sections.coverage_gaps(read_reached_pages(spark, data_dir, last_page))


def listing_rank_moves(
    spark: SparkSession, data_dir: str, last_page: int = LAST_PAGE
) -> DataFrame:
    """Compute each game's rank change between runs of a section's listing.

    A game's rank is its first position in a run, assuming all pages are full. It is compared
    with the rank in the section's most recent earlier run that listed the game.
    """
    return sections.rank_changes(
        listing.explode_ids(read_reached_pages(spark, data_dir, last_page))
    )


def incremental_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Write listed games missing from the catalog to ``fetch_plan``, for an incremental fetch."""
    entries = listing.explode_ids(read_reached_pages(spark, data_dir, last_page))
    plan = sections.unknown_games(entries, read_games(spark, data_dir))
    return save_table(plan, f"{output_folder(spark, out_dir)}/fetch_plan")
