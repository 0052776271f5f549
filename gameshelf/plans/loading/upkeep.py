"""Maintain the stored catalog and derive normalized tables for joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from gameshelf.operators import upkeep
from gameshelf.operators.extra_fields import ExtraField, latest_values
from gameshelf.operators.joins import join_aggregate
from gameshelf.schemas import GAMES
from gameshelf.scratch import checkpoint, output_folder, stage, stage_with_metrics
from gameshelf.sources.catalog import (
    CATALOG,
    open_archive,
    open_catalog,
    read_archive,
    read_games,
)
from gameshelf.sources.store import ParquetTable
from gameshelf.sources.tables import compact_partitions, read_table, save_table

EXTRA_COLUMNS = ("ratings_count:integer", "website:text", "age_rating:integer:from")


def refresh_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each game's latest record into the ``catalog`` to keep it up to date.

    Records without an id can't be matched and are written to ``without_id``. Returns the merged
    table with the ``action`` taken on each row.
    """
    out_dir = output_folder(spark, out_dir)
    catalog = open_catalog(spark, out_dir, read_games(spark, data_dir))
    actions = merge_records(
        catalog, read_table(spark, data_dir, "snapshot_records"), out_dir
    )
    return (
        catalog.read()
        .select(*GAMES)
        .join(actions, "id", "left")
        .fillna("kept", "action")
    )


def merge_records(catalog: ParquetTable, records: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the latest records and return whether each id was 'inserted' or 'replaced'.

    Extra columns added to the catalog aren't sourced from records, so their values are preserved.
    """
    save_table(
        compact_partitions(records.filter(isnull("id"))), f"{out_dir}/without_id"
    )
    extra_cols = (name for name in catalog.columns if name not in CATALOG)
    existing = catalog.read().select(
        "id", *extra_cols, lit("replaced").alias("_action")
    )
    latest = upkeep.latest_catalog_rows(records).select(*GAMES)
    changes = stage(latest.join(existing, "id", "left"))
    catalog.upsert(changes)
    return changes.selectExpr("id", "nvl(_action, 'inserted') AS action")


def backfill_descriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing descriptions in the ``catalog`` from any detail response that has one.

    Returns each game that was missing a description, with the response used to fill it, if any.
    """
    catalog = open_catalog(
        spark, output_folder(spark, out_dir), read_games(spark, data_dir)
    )
    return repair_descriptions(catalog, read_table(spark, data_dir, "detail_responses"))


def repair_descriptions(catalog: ParquetTable, responses: DataFrame) -> DataFrame:
    """Apply the ``backfill_descriptions`` logic to an open table."""
    existing = catalog.read()
    descriptions = stage(upkeep.find_descriptions(existing, responses))
    catalog.upsert(upkeep.repaired_rows(existing, descriptions))
    return descriptions


def retire_withdrawn_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move games that were removed from the service from the ``catalog`` to the ``archive``.

    Returns every previously stored game with its ``state`` from the latest conclusive lookup:
    'withdrawn' for a 404, 'confirmed' for a record, and 'unchecked' if there is neither. Games are
    archived before they are deleted, so a failure between the two steps loses no data. A game that
    is back in the catalog and not withdrawn is removed from the archive.
    """
    out_dir = output_folder(spark, out_dir)
    catalog = open_catalog(spark, out_dir, read_games(spark, data_dir))
    responses = read_table(spark, data_dir, "detail_responses")
    return retire_games(catalog, open_archive(spark, out_dir), responses)


def retire_games(
    catalog: ParquetTable, archive: ParquetTable, responses: DataFrame
) -> DataFrame:
    """Apply the ``retire_withdrawn_games`` logic to open tables."""
    existing = catalog.read()
    archived = archive.read().selectExpr("id", "true AS was_archived")
    is_withdrawn = col("state") == "withdrawn"
    is_restored = col("was_archived") & ~is_withdrawn
    states, metrics = stage_with_metrics(
        upkeep.game_availability(existing.select("id", "name"), responses).join(
            archived, "id", "left"
        ),
        withdrawn=count_if(is_withdrawn),
        back=count_if(is_restored),
    )
    if metrics["withdrawn"]:
        archive.upsert(existing.join(states.filter(is_withdrawn), "id", "left_semi"))
        catalog.remove(states.filter(is_withdrawn))
    if metrics["back"]:
        archive.remove(states.filter(is_restored))
    return states.drop("was_archived")


def add_catalog_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = EXTRA_COLUMNS,
) -> DataFrame:
    """Add ``catalog`` columns for fields that loads drop, populated from landed detail responses.

    Each entry in ``columns`` has the form ``KEY:TYPE``, where the type is integer, number or text.
    With ``KEY:TYPE:INNER``, the nested key ``INNER`` is extracted from object values. Each game
    uses its latest response containing the key, so a key that the service no longer returns keeps
    its last value. Games loaded later have nulls until this job is rerun.
    """
    fields = [ExtraField.parse(column) for column in columns]
    names = [field.name for field in fields]
    if not names or len({*CATALOG, *map(str.lower, names)}) < len(CATALOG) + len(names):
        raise ValueError("name one or more columns, each once, that loads don't fill")
    catalog = open_catalog(
        spark, output_folder(spark, out_dir), read_games(spark, data_dir)
    )
    catalog.set_columns(
        latest_values(read_table(spark, data_dir, "detail_responses"), fields)
    )
    return catalog.read().select(*GAMES, *names)


def compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small ``catalog`` files left by incremental loads into one file per bucket."""
    catalog = open_catalog(spark, data_dir, read_games(spark, data_dir))
    catalog.compact()
    return catalog.read()


def verify_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary key violations across the ``catalog`` and ``archive`` tables combined.

    Parquet has no key constraints. The jobs maintain one row per game, but external writers may not.
    ``problem`` is 'no_id', 'repeated' or 'also_archived' (fixed by the next retirement run).
    """
    catalog_counts, archive_counts = (
        games.groupBy("id").agg(count("*").alias(count_col))
        for games, count_col in (
            (read_games(spark, data_dir), "stored"),
            (read_archive(spark, data_dir), "archived"),
        )
    )
    problem_expr = """CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN stored > 1 OR archived > 1 THEN 'repeated'
        WHEN stored = archived THEN 'also_archived'
    END AS problem"""
    counts = catalog_counts.join(archive_counts, "id", "full").fillna(
        0, ["stored", "archived"]
    )
    return counts.selectExpr("id", problem_expr, "stored", "archived").filter(
        "problem IS NOT NULL"
    )


def catalog_link_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize platforms and genres into ``labels`` and ``game_labels``, and return their join.

    Queries can then join on a label instead of searching comma-separated strings.
    """
    out_dir = output_folder(spark, out_dir)
    labelled = checkpoint(
        upkeep.game_labels(read_table(spark, data_dir, "snapshot_records"))
    )
    labels = save_table(upkeep.number_labels(labelled), f"{out_dir}/labels")
    links = join_aggregate(labelled, labels, "kind", "label")
    links = save_table(
        links.select("id", "kind", "label_id", "list_pos"), f"{out_dir}/game_labels"
    )
    joined = join_aggregate(links, labels, "kind", "label_id")
    return joined.select("id", "kind", "label", "label_id", "list_pos")
