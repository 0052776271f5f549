"""Streaming enrichment from detail responses while harvests are still running."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, struct

from gameshelf.functions.catalog import FAILED_DESCRIPTION
from gameshelf.functions.records import description_or_default, typed_fields
from gameshelf.operators import listing
from gameshelf.operators.joins import asof_join_forward, semi_join
from gameshelf.operators.lookups import successful_responses
from gameshelf.schemas import RECORD, RESPONSE_ORDER
from gameshelf.scratch import output_folder, stage
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import stream_table
from gameshelf.streaming.batches import (
    FILES_PER_BATCH,
    day_partition,
    upsert_running_aggregate,
    read_time_window,
    run_stream,
    stream_responses,
)

# Maximum delay between a page fetch and a detail lookup that can match one of its entries.
LOOKUP_DELAY = timedelta(minutes=10)

ENRICHED_SCHEMA = {
    "page_response_id": "BIGINT",
    "pos": "INT",
    "run_id": "BIGINT",
    "page": "INT",
    "game_id": "BIGINT",
    "detail_response_id": "BIGINT",
    "description": "STRING",
    "listed_at": "TIMESTAMP",
}
DETAIL_LOOKUP_SCHEMA = {
    "run_id": "BIGINT",
    "game_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "response_id": "BIGINT",
    "description": "STRING",
}
_ENTRY_KEY = ["page_response_id", "pos"]
_LOOKUP_KEY = ["run_id", "game_id"]

LATEST_FIELDS = ("name", "rating", "metacritic", "playtime")
LATEST_SCHEMA = {
    "request_id": "BIGINT",
    "response_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
} | {field: RECORD[field] for field in LATEST_FIELDS}


def stream_enrich_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each listing entry into ``entries`` with its first matching lookup's description.

    An entry is written as soon as its page arrives, even if unmatched. It is joined again whenever
    a lookup for the same game arrives that could be its earliest match.
    """
    out_dir = output_folder(spark, out_dir)
    entries_table = ParquetTable(
        spark,
        f"{out_dir}/entries",
        ENRICHED_SCHEMA,
        _ENTRY_KEY,
        day_partition("listed_at"),
    )
    details_table = ParquetTable(
        spark,
        f"{out_dir}/answers",
        DETAIL_LOOKUP_SCHEMA,
        partition=day_partition("fetched_at"),
    )
    entries_table.create()
    details_table.create()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_details_df = stage(
            _extract_successful_details(batch_df.filter("stage = 'detail'")).select(
                *DETAIL_LOOKUP_SCHEMA
            )
        )
        details_table.append(new_details_df, batch_label)
        new_entries_df = _extract_listing_entries(batch_df.filter("stage = 'page'"))
        candidates_df = read_time_window(
            entries_table,
            "listed_at",
            new_details_df,
            "fetched_at",
            before=LOOKUP_DELAY,
        )
        affected_df = semi_join(candidates_df, new_details_df, *_LOOKUP_KEY).select(
            *new_entries_df.columns
        )
        entries_table.upsert(
            _join_details(
                stage(new_entries_df.unionByName(affected_df).distinct()), details_table
            )
        )

    responses_df = stream_responses(spark, data_dir, files_per_batch)
    run_stream("enrich_listings", responses_df, process_batch, out_dir, every)
    return entries_table.read().drop("listed_at", "day")


def _extract_listing_entries(pages_df: DataFrame) -> DataFrame:
    return listing.explode_ids(listing.classify_pages(pages_df)).selectExpr(
        "response_id AS page_response_id",
        "pos",
        "run_id",
        "page",
        "game_id",
        "fetched_at AS listed_at",
    )


def _extract_successful_details(details_df: DataFrame) -> DataFrame:
    return successful_responses(details_df, ["description"]).withColumns(
        {"game_id": col("request_id"), "description": description_or_default("detail")}
    )


def _join_details(entries_df: DataFrame, details_table: ParquetTable) -> DataFrame:
    candidates_df = read_time_window(
        details_table, "fetched_at", entries_df, "listed_at", after=LOOKUP_DELAY
    )
    joined_df = asof_join_forward(
        entries_df,
        candidates_df,
        key=_LOOKUP_KEY,
        row_time="listed_at",
        row_id=_ENTRY_KEY,
        event_time="fetched_at",
        event_id="response_id",
        within=LOOKUP_DELAY,
    ).withColumnRenamed("response_id", "detail_response_id")
    description = nvl2("detail_response_id", "description", lit(FAILED_DESCRIPTION))
    return joined_df.withColumn("description", description)


def stream_latest_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each game's name and scores from its most recent successful lookup into ``latest``.

    The streaming state holds one small row per game, so late responses can be compared without
    reading the table.
    """
    out_dir = output_folder(spark, out_dir)
    latest_table = ParquetTable(
        spark, f"{out_dir}/latest", LATEST_SCHEMA, ["request_id"]
    ).create()
    version = struct(*RESPONSE_ORDER, *typed_fields("detail", LATEST_FIELDS))
    latest_df = (
        successful_responses(
            stream_table(spark, data_dir, "detail_responses", files_per_batch),
            LATEST_FIELDS,
        )
        .select("request_id", version.alias("version"))
        .groupBy("request_id")
        .agg(F.max("version").alias("newest"))
        .select("request_id", "newest.*")
    )
    upsert_running_aggregate("latest_details", latest_df, latest_table, out_dir, every)
    return latest_table.read()
