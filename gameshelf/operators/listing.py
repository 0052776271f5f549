"""Parse each run's paginated listing responses into the entries to harvest.

A run reads pages sequentially and stops at the first unusable one. Here all pages are classified
in parallel, and a page counts as *reached* if every page before it in the run is 'good'.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    struct,
    transform,
    when,
)

from gameshelf.functions.evaluation import column_or_name, let, evaluate_once
from gameshelf.functions.json_text import (
    UNLIMITED_STRING_OPTIONS,
    member_items,
    parse_strictly,
    protect_numbers,
    restore_numbers,
)
from gameshelf.functions.numbers import json_integer
from gameshelf.functions.records import parse_record
from gameshelf.operators.picking import keep_last
from gameshelf.schemas import RESPONSE_ORDER

LAST_PAGE = 200

# Null-safe, so its negation also selects requests that got no response.
STATUS_IS_OK = "(status <=> 200)"

# Outcomes that require the run to be restarted.
FAILED_OUTCOMES = ("missing", "failed", "unreadable")


def classify_pages(responses: DataFrame) -> DataFrame:
    """Add each page's ``verdict`` and the ``game_ids`` of its results, in order.

    ``verdict`` is 'failed' (status not 200), 'unreadable' (not a JSON object), 'exhausted' (no
    results) or 'good'. An id is null unless it is a JSON integer.
    """
    parsed = responses.withColumn(
        "_page", evaluate_once(when(expr(STATUS_IS_OK), _parse_page("body")))
    )
    verdict_sql = f"""CASE
        WHEN NOT {STATUS_IS_OK} THEN 'failed'
        WHEN _page IS NULL THEN 'unreadable'
        WHEN array_size(_page.game_ids) > 0 THEN 'good'
        ELSE 'exhausted'
    END AS verdict"""
    return parsed.selectExpr("* EXCEPT (_page)", verdict_sql, "_page.*")


@column_or_name
def _parse_page(body: Column) -> Column:
    """Parse a page's ids. A ``regular`` page lists only objects, so other keys can be skipped."""

    def to_struct(page: Column, ids: Column, regular: bool) -> Column:
        game_ids = transform(ids, json_integer).alias("game_ids")
        return when(page.isNotNull(), struct(game_ids, lit(regular).alias("regular")))

    parsed_page = parse_strictly(body, "STRUCT<results ARRAY<STRUCT<id VARIANT>>>")
    fallback_records = transform(
        member_items(body, "results"), lambda r: parse_record(r, ["id"])
    )
    return coalesce(
        let(
            parsed_page,
            lambda page: to_struct(page, page["results"]["id"], regular=True),
        ),
        to_struct(parse_record(body, []), fallback_records["id"], regular=False),
    )


def get_reached_pages(
    runs: DataFrame, responses: DataFrame, last_page: int = LAST_PAGE
) -> DataFrame:
    """Return each run's consecutive good pages, plus the page that stopped it, if received."""
    return take_until_stop(runs, classify_pages(responses), last_page)


def take_until_stop(
    runs: DataFrame, pages: DataFrame, last_page: int = LAST_PAGE
) -> DataFrame:
    """Like ``get_reached_pages``, for already classified pages. Adds the run's settings to each.

    Only the latest response for each page is used. Together with the page range filter, this
    limits a run to one row per page, however many responses it received.
    """
    page = col("page")
    latest = keep_last(
        pages.filter(page <= last_page), ["run_id", "page"], RESPONSE_ORDER
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest.join(runs, "run_id")
        .filter("page >= first_page")
        .withColumn(
            "_good_before", count_if(col("verdict") == "good").over(preceding_window)
        )
        .filter("page = first_page + _good_before")
        .drop("_good_before")
    )


def resume_points(
    runs: DataFrame, reached_pages: DataFrame, last_page: int = LAST_PAGE
) -> DataFrame:
    """Return each run's progress, its stop reason, and the page to resume from."""
    progress = reached_pages.groupBy("run_id").agg(
        expr("count_if(verdict = 'good') AS good_pages"),
        expr("sum(array_size(game_ids)) AS entries"),
        expr("max(verdict) FILTER (WHERE verdict != 'good') AS stop_verdict"),
        expr("max(status) FILTER (WHERE verdict != 'good') AS stop_status"),
    )
    next_page = expr("first_page + good_pages")
    stop_page = when(next_page <= last_page, next_page.cast("int"))
    outcome = nvl2(stop_page, coalesce("stop_verdict", lit("missing")), lit("complete"))
    return (
        runs.join(progress, "run_id", "left")
        .fillna(0, ["good_pages", "entries"])
        .select(
            "run_id",
            outcome.alias("outcome"),
            "good_pages",
            "entries",
            stop_page.alias("stop_page"),
            "stop_status",
            when(outcome.isin(*FAILED_OUTCOMES), stop_page).alias("resume_page"),
        )
    )


def runs_to_resume(runs: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the settings of failed runs, with ``first_page`` set to the page to resume from."""
    resume_pages = progress.filter(isnotnull("resume_page")).select(
        "run_id", "resume_page"
    )
    updated_runs = runs.join(resume_pages, "run_id").withColumn(
        "first_page", col("resume_page")
    )
    return updated_runs.select(*runs.columns)


def explode_ids(pages: DataFrame) -> DataFrame:
    """Explode classified pages into one row per result, with its ``pos`` and ``game_id``."""
    entries = pages.select("*", posexplode("game_ids").alias("pos", "game_id"))
    return _without_page_columns(entries)


def explode_records(pages: DataFrame) -> DataFrame:
    """Like ``explode_ids``, but also include the full result as JSON text in ``record``."""
    objects = from_json("body", "results ARRAY<STRING>", UNLIMITED_STRING_OPTIONS)[
        "results"
    ]
    records = when(col("regular"), objects).otherwise(member_items("body", "results"))
    results = arrays_zip(col("game_ids").alias("game_id"), records.alias("record"))
    record = coalesce(restore_numbers(col("_result.record")), lit("null"))
    entries = (
        pages.filter("verdict = 'good'")
        .withColumn("body", protect_numbers(col("body")))
        .select("*", posexplode(results).alias("pos", "_result"))
        .select("*", "_result.game_id", record.alias("record"))
    )
    return _without_page_columns(entries.drop("_result"))


def _without_page_columns(entries: DataFrame) -> DataFrame:
    return entries.drop("status", "body", "verdict", "game_ids", "regular")
