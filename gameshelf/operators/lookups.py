"""Join listing entries with the detail records that were fetched for them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gameshelf.functions.catalog import FAILED_DESCRIPTION, differing_fields
from gameshelf.functions.evaluation import evaluate_once
from gameshelf.functions.json_text import add_members, drop_member, quote
from gameshelf.functions.records import (
    description_or_default,
    narrow_record,
    parse_record,
    typed_fields,
)
from gameshelf.operators.listing import FAILED_OUTCOMES, STATUS_IS_OK
from gameshelf.operators.picking import keep_last
from gameshelf.schemas import ENTRY_POSITION, RECORD, RESPONSE_ORDER

DESCRIPTION_STATES = ("absent", "null", "empty", "given")

# Fields expected to match between a listing record and its detail record.
SHARED_FIELDS = ("id", "slug", "name", "released", "rating", "metacritic", "playtime")


def parse_details(responses: DataFrame, fields: Iterable[str] = RECORD) -> DataFrame:
    """Parse ``fields`` into a raw ``detail`` record, or set ``failure`` to the failure reason.

    A response succeeds if its status is 200 and its body is a valid JSON object.
    """
    detail = evaluate_once(when(expr(STATUS_IS_OK), parse_record("body", fields)))
    failure = expr(
        f"if(detail IS NULL, if({STATUS_IS_OK}, 'unreadable', 'failed'), NULL)"
    )
    return responses.withColumn("detail", detail).withColumn("failure", failure)


def successful_responses(
    responses: DataFrame, fields: Iterable[str] = RECORD
) -> DataFrame:
    """Return the successful responses, each with its raw record in ``detail``."""
    parsed = parse_details(responses.filter(STATUS_IS_OK), fields)
    return parsed.filter(isnull("failure")).drop("failure")


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each run and game."""
    return keep_last(responses, ["run_id", "request_id"], RESPONSE_ORDER)


def latest_parsed_responses(responses: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return the latest responses, parsed before deduplication so only ``fields`` are shuffled."""
    return latest_responses(parse_details(responses, fields))


def join_responses(
    entries: DataFrame, responses: DataFrame, *columns: str
) -> DataFrame:
    """Join each entry to its response's ``status``, ``failure`` and ``columns`` by run and game.

    Entries are never dropped or duplicated. ``failure`` is 'no_id' for an entry without an id and
    'missing' for one without a response.
    """
    latest = responses.select(
        "run_id",
        col("request_id").alias("game_id"),
        lit(True).alias("_answered"),
        "status",
        "failure",
        *columns,
    )
    failure = (
        when(isnull("game_id"), "no_id")
        .when(isnull("_answered"), "missing")
        .otherwise(col("failure"))
    )
    # Force a sort-merge join: both sides grow with the data, and the planner badly underestimates
    # the size of parsed JSON. The responses are already sorted by the join key, so it is cheap.
    joined = entries.join(latest.hint("merge"), ["run_id", "game_id"], "left")
    return joined.withColumn("failure", failure).drop("_answered")


def enrich_with_descriptions(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the wide harvest: each entry's full ``record`` plus the description from its lookup."""
    parsed = latest_parsed_responses(responses, ["description"]).withColumn(
        "description", description_or_default("detail")
    )
    description = when(isnull("failure"), col("description")).otherwise(
        FAILED_DESCRIPTION
    )
    is_object = col("record").startswith("{")
    base_record = when(is_object, drop_member("record", "description")).otherwise("{}")
    return join_responses(entries, parsed, "description").withColumns(
        {
            "description": description,
            "record": add_members(base_record, description=quote(description)),
        }
    )


def enrich_with_details(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the narrow harvest: each entry and its detail ``record``, null if the lookup failed."""
    record = when(isnull("failure"), narrow_record("detail"))
    # Nearly the whole body is needed here, so it is cheaper to deduplicate before parsing.
    parsed = parse_details(latest_responses(responses))
    return join_responses(entries, parsed, "detail").withColumn("record", record)


def failed_pages(stop_points: DataFrame) -> DataFrame:
    """Return failure log rows for the pages at which runs aborted."""
    return stop_points.filter(col("outcome").isin(*FAILED_OUTCOMES)).selectExpr(
        "run_id",
        "'page' AS stage",
        "stop_page AS page",
        "CAST(NULL AS INT) AS pos",
        "CAST(NULL AS BIGINT) AS request_id",
        "stop_status AS status",
        "outcome AS reason",
    )


def failed_lookups(lookup_results: DataFrame) -> DataFrame:
    """Return failure log rows for the entries without a detail record."""
    return lookup_results.filter(isnotnull("failure")).selectExpr(
        "run_id",
        "'detail' AS stage",
        "page",
        "pos",
        "game_id AS request_id",
        "status",
        "failure AS reason",
    )


def count_harvests(
    runs: DataFrame, entries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count wide and narrow harvest records and description states per run."""
    description = col("detail.description")
    state = (
        when(isnotnull("failure"), None)
        .when(description.isNull(), "absent")
        .when(is_variant_null(description), "null")
        .when(description.cast("string") == "", "empty")
        .otherwise("given")
    )
    latest = latest_responses(
        parse_details(responses, ["description"]).withColumn("state", state)
    )
    counts = (
        join_responses(entries, latest, "state")
        .groupBy("run_id")
        .agg(
            count("*").alias("wide_records"),
            count_distinct("game_id").alias("distinct_games"),
            count("state").alias("narrow_records"),
            count("failure").alias("failed_lookups"),
            *(
                expr(f"count_if(state = '{s}') AS description_{s}")
                for s in DESCRIPTION_STATES
            ),
        )
    )
    return runs.select("run_id").join(counts, "run_id", "left").fillna(0)


def find_mismatches(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the entries whose listing ``record`` and detail record differ in a shared field."""
    pairs = (
        join_responses(
            entries.withColumn("listed", parse_record("record", SHARED_FIELDS)),
            latest_parsed_responses(responses, SHARED_FIELDS),
            "detail",
        )
        .filter(isnull("failure"))
        .select(
            *ENTRY_POSITION,
            struct(*typed_fields("listed", SHARED_FIELDS)).alias("listed"),
            struct(*typed_fields("detail", SHARED_FIELDS)).alias("detail"),
        )
    )
    differences = differing_fields("listed", "detail", SHARED_FIELDS)
    return pairs.select(
        *ENTRY_POSITION,
        col("listed.id").alias("listed_id"),
        col("detail.id").alias("detail_id"),
        evaluate_once(differences).alias("differing_fields"),
    ).filter("differing_fields != ''")
