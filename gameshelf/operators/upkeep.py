"""Keep stored games up to date, since loads never update existing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    posexplode,
    schema_of_variant,
    struct,
)

from gameshelf.functions.catalog import differing_fields, lacks_description
from gameshelf.functions.evaluation import evaluate_once
from gameshelf.functions.markup import clean_text
from gameshelf.operators.flattening import flatten
from gameshelf.operators.joins import join_aggregate, semi_join
from gameshelf.operators.lookups import parse_details, successful_responses
from gameshelf.operators.ordering import with_row_number
from gameshelf.operators.picking import keep_first, keep_last
from gameshelf.schemas import RECORD_ORDER, RESPONSE_ORDER, SNAPSHOT_POSITION
from gameshelf.scratch import checkpoint

# Excludes the year (derived from the date) and the description (backfilled by a separate job).
COMPARED_COLUMNS = (
    "slug",
    "name",
    "datereleased",
    "background_image",
    "rating",
    "metacritic",
    "playtime",
    "platforms",
    "genres",
)


def latest_catalog_rows(records: DataFrame) -> DataFrame:
    """Return the latest record for each id as a catalog row, with its snapshot position."""
    latest = keep_last(records.filter(isnotnull("id")), ["id"], RECORD_ORDER)
    return flatten(latest, *SNAPSHOT_POSITION)


def game_availability(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return whether each stored game is still available from the API and when it was last checked.

    Only a 404 or a parseable record is conclusive. ``missing_since`` is the time of the first 404
    with no later successful response.
    """
    conclusive = checkpoint(
        parse_details(responses.filter("status IN (200, 404)"), [])
        .filter("status = 404 OR failure IS NULL")
        .select(
            expr("request_id AS id"), struct(*RESPONSE_ORDER).alias("moment"), "status"
        )
    )
    latest_checks = conclusive.groupBy("id").agg(
        expr("max(moment.fetched_at) AS checked_at"),
        expr("max(if(status = 200, moment, NULL)) AS confirmation"),
    )
    missing = (
        join_aggregate(conclusive.filter("status = 404"), latest_checks, "id")
        .filter("confirmation IS NULL OR moment > confirmation")
        .groupBy("id")
        .agg(F.min("moment.fetched_at").alias("missing_since"))
    )
    state = "nvl2(missing_since, 'withdrawn', nvl2(checked_at, 'confirmed', 'unchecked')) AS state"
    joined = stored.join(latest_checks, "id", "left").join(missing, "id", "left")
    return joined.selectExpr("id", "name", state, "checked_at", "missing_since")


def stale_games(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored games that differ from their latest record, with the changed columns."""
    compared = struct(*COMPARED_COLUMNS)
    latest = latest_catalog_rows(records).select(
        "id", *SNAPSHOT_POSITION, compared.alias("new")
    )
    changed_fields = differing_fields("old", "new", COMPARED_COLUMNS)
    return (
        latest.join(stored.select("id", compared.alias("old")), "id")
        .select(
            "id",
            *SNAPSHOT_POSITION,
            changed_fields.alias("changed_fields"),
            col("old.rating").alias("stored_rating"),
            col("new.rating").alias("new_rating"),
        )
        .filter("changed_fields != ''")
    )


def find_descriptions(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the latest valid description in ``responses`` for each game that is missing one."""
    missing = stored.filter(lacks_description("description")).selectExpr(
        "id", "description AS old_description"
    )
    matched_responses = semi_join(
        responses.withColumnRenamed("request_id", "id"), missing, "id"
    )
    raw_description = col("detail.description")
    candidates = (
        successful_responses(matched_responses, ["description"])
        .filter(schema_of_variant(raw_description) == "STRING")
        .select(
            "id",
            *RESPONSE_ORDER,
            evaluate_once(clean_text(raw_description.cast("string"))).alias("found"),
        )
        .filter(~lacks_description("found"))
    )
    latest = keep_last(candidates, ["id"], RESPONSE_ORDER)
    return missing.join(latest.hint("merge"), "id", "left").select(
        "id",
        "old_description",
        coalesce("found", "old_description").alias("description"),
        "response_id",
    )


def repaired_rows(stored: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return the stored rows matched by ``find_descriptions``, with the description backfilled."""
    updates = descriptions.filter(isnotnull("response_id")).select("id", "description")
    return stored.drop("description").join(updates, "id")


def game_labels(records: DataFrame) -> DataFrame:
    """Return each platform and genre in a game's first record, with its first list position."""
    first_records = keep_first(records.filter(isnotnull("id")), ["id"], RECORD_ORDER)
    labels_by_kind = (
        "map('platform', parent_platforms.platform.name, 'genre', genres.name)"
    )
    return (
        first_records.selectExpr("id", f"explode({labels_by_kind}) AS (kind, labels)")
        .select("id", "kind", posexplode("labels").alias("list_pos", "label"))
        .filter("label != ''")
        .groupBy("id", "kind", "label")
        .agg(F.min("list_pos").alias("list_pos"))
    )


def number_labels(labelled_games: DataFrame) -> DataFrame:
    """Assign ids to the distinct labels of each kind, starting at 1 in code point order."""
    labels = checkpoint(labelled_games.select("kind", "label").distinct())
    return with_row_number(labels, "label_id", ["label"], within=["kind"])
