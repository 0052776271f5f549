"""Combine and compare listings across the runs of each catalog section."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)

from gameshelf.functions.urls import detail_url
from gameshelf.operators.listing import explode_ids
from gameshelf.operators.ordering import Ordered
from gameshelf.schemas import RUN_ORDER
from gameshelf.scratch import checkpoint


def merge_run_listings(crawled_pages: DataFrame) -> DataFrame:
    """Merge the entries of all runs into one numbered listing per section, flagging duplicates."""
    pages = checkpoint(
        crawled_pages.filter("verdict = 'good'").select(
            "base_url", *RUN_ORDER, "page", "game_ids"
        )
    )
    # Sort whole pages; an entry's sequence number follows from its position on the page.
    entry_count = array_size("game_ids")
    with_offsets = (
        Ordered.by(pages, [*RUN_ORDER, "page"], within=["base_url"])
        .running_sum("through", entry_count)
        .rows.withColumn("before", col("through") - entry_count)
    )
    entries = explode_ids(with_offsets).selectExpr(
        "base_url", "before + pos + 1 AS ingest_seq", "run_id", "page", "pos", "game_id"
    )
    first_occurrences = (
        entries.groupBy("base_url", "game_id")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
        .select("base_url", "ingest_seq", lit(True).alias("debut"))
    )
    # Join on sequence number rather than game id to avoid skew from games listed on every page.
    return entries.join(first_occurrences, ["base_url", "ingest_seq"], "left").select(
        *entries.columns, (isnotnull("game_id") & isnull("debut")).alias("is_repeat")
    )


def coverage_gaps(crawled_pages: DataFrame) -> DataFrame:
    """Return the page ranges that no run has covered, per section and page size."""
    section_key = ["base_url", "page_size"]
    covered = (
        crawled_pages.filter("verdict = 'good' AND page >= 1")
        .select(*section_key, "page")
        .distinct()
    )
    prev_page = lag("page", default=0).over(
        Window.partitionBy(*section_key).orderBy("page")
    )
    return (
        covered.withColumn("before", prev_page)
        .selectExpr(
            *section_key,
            "before + 1 AS gap_first",
            "page - 1 AS gap_last",
            "page - before - 1 AS gap_pages",
        )
        .filter("gap_pages > 0")
    )


def rank_changes(entries: DataFrame) -> DataFrame:
    """Compare each game's rank in each run with its previous rank in the same section."""
    listing_rank = expr("(page - 1L) * page_size + pos + 1")
    ranks = checkpoint(
        entries.filter(isnotnull("game_id"))
        .groupBy("base_url", *RUN_ORDER, "game_id")
        .agg(F.min(listing_rank).alias("listing_rank"))
    )
    return (
        Ordered.by(ranks, RUN_ORDER, within=["game_id", "base_url"])
        .previous("before", "run_id", "listing_rank")
        .rows.selectExpr(
            "run_id",
            "game_id",
            "listing_rank",
            "before.run_id AS previous_run_id",
            "before.listing_rank AS previous_rank",
            "before.listing_rank - listing_rank AS places_gained",
        )
    )


def unknown_games(entries: DataFrame, games: DataFrame) -> DataFrame:
    """Return the listed games that are missing from the catalog, each with its detail URL."""
    listed = (
        entries.filter(isnotnull("game_id"))
        .groupBy("game_id")
        .agg(
            count("*").alias("sightings"),
            F.max(struct(*RUN_ORDER, "base_url")).alias("last"),
        )
    )
    return listed.join(
        games.selectExpr("id AS game_id"), "game_id", "left_anti"
    ).select(
        "game_id",
        "sightings",
        col("last.run_id").alias("last_run_id"),
        detail_url("last.base_url", "game_id").alias("url"),
    )
