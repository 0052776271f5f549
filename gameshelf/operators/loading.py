"""Insert-only load logic: the first record for each id is stored, and rows are never updated.

A record with a null id gets a surrogate key: the maximum id stored at that point plus 1. That key
then counts as stored, so any later record with the same value as its source id is skipped.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    raise_error,
    struct,
    try_add,
    try_subtract,
    zeroifnull,
)

from gameshelf.functions.evaluation import evaluate_once
from gameshelf.functions.times import utc_date
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.ordering import Ordered
from gameshelf.operators.picking import keep_first
from gameshelf.schemas import RECORD_ORDER
from gameshelf.scratch import checkpoint, stage, stage_with_metrics


def assign_keys(
    records: DataFrame, target: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the ``order`` columns and a surrogate ``assigned_id`` for each null-id record."""
    base_id = _max_id(target)
    if base_id is None:
        (base_id,) = records.agg(_first_id(order)).first()
    return _assign_keys_above(base_id, records, order)


def _assign_keys_above(
    base_id: int, records: DataFrame, order: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Assign keys above ``base_id`` using two running aggregates instead of a sequential pass.

    For the ``n``-th null-id record, an earlier id that followed ``m`` null ids raises the key to at
    least ``id + n - m``. The key is therefore ``n`` plus the running maximum of ``id - m``.
    """
    source_id = col("id")
    id_is_null = isnull("id")
    candidates = records.select(*order, "id").filter(id_is_null | (source_id > base_id))
    running_aggregates = (
        Ordered.by(candidates, order, total=row_count)
        .running_sum("keyless_so_far", id_is_null.cast("int"))
        .running_max("base", try_subtract(source_id, "keyless_so_far"))
        .rows
    )
    surrogate_key = coalesce(
        try_add(greatest("base", lit(base_id)), "keyless_so_far"),
        raise_error("no 64-bit key is left for a record without an id"),
    )
    return running_aggregates.filter(id_is_null).select(
        *order, surrogate_key.alias("assigned_id")
    )


def _max_id(df: DataFrame) -> int | None:
    max_row = df.select("id").orderBy(desc("id")).first()
    return max_row and max_row["id"]


def _first_id(order: Sequence[str]) -> Column:
    """Return the base id for an empty target table: the first record's id, or 0 if it is null."""
    return zeroifnull(min_by("id", struct(*order)))


def filter_new_records(records: DataFrame, target: DataFrame) -> DataFrame:
    """Return the records whose id is not in ``target``."""
    return records.join(target.select("id"), "id", "left_anti")


def deduplicate_new_records(
    records: DataFrame, target: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the first record for each new id, without shuffling the bucketed ``target``.

    Stops the optimizer from pushing down the join, which would send a hot id's records to one task.
    """
    deduplicated = keep_first(records.filter(isnotnull("id")), ["id"], order)
    return filter_new_records(
        deduplicated.withColumn("id", evaluate_once(col("id"))), target.hint("merge")
    )


class InsertBatch(NamedTuple):
    """The ``records`` to insert, and a close upper bound on their ``count``."""

    records: DataFrame
    count: int


def records_to_insert(
    records: DataFrame,
    target: DataFrame,
    order: Sequence[str],
    retired: DataFrame | None = None,
) -> InsertBatch:
    """Return the records that a load in this order inserts into ``target``, with their final ids.

    Inserts are selected eagerly using only the id and ``order`` columns, then joined back to the
    full records. If the selection is small enough to broadcast, no other records are shuffled.
    ``records`` is read more than once, so it should be a materialized table.

    Surrogate keys also start above the ids of ``retired`` games, so those are never reassigned.
    A record whose source id is a retired id is still inserted.
    """
    ids = target.select("id")
    max_id = _max_id(ids if retired is None else ids.union(retired.select("id")))
    insert_ids, count = _resolve_insert_ids(
        records.select(*order, "id"), target, order, max_id
    )
    keyed_records = records.withColumn("_record", struct(*order, "id")).drop("id")
    inserts = keep_first(keyed_records.join(insert_ids, "_record"), ["_record"], ["id"])
    return InsertBatch(inserts.select(*records.columns), count)


def _resolve_insert_ids(
    record_keys: DataFrame, target: DataFrame, order: Sequence[str], max_id: int | None
) -> InsertBatch:
    """Map each insert's ``_record`` key (``order`` columns and source id) to its final ``id``."""
    id_is_null = isnull("id")
    # Drop duplicates and existing ids first: they aren't inserted and don't affect key assignment.
    new_records = deduplicate_new_records(record_keys, target, order)
    candidates, metrics = stage_with_metrics(
        new_records.unionByName(record_keys.filter(id_is_null)),
        count=F.count("*"),
        keyless=count_if(id_is_null),
        contenders=count_if(coalesce(col("id") > lit(max_id), lit(True))),
        first_id=_first_id(order),
    )
    source_ids = candidates.select(struct(*order, "id").alias("_record"), "id")
    if not metrics["keyless"]:
        return InsertBatch(source_ids, metrics["count"])
    base_id = metrics["first_id"] if max_id is None else max_id
    null_id = lit(None).cast("bigint").alias("id")
    assigned_ids = stage(
        _assign_keys_above(base_id, candidates, order, metrics["contenders"])
    ).select(struct(*order, null_id).alias("_record"), col("assigned_id").alias("id"))
    return InsertBatch(
        filter_new_records(source_ids.filter(~id_is_null), assigned_ids).unionByName(
            assigned_ids
        ),
        metrics["count"],
    )


def preview_new_games(records: DataFrame, target: DataFrame) -> DataFrame:
    """Return the first record for each id not in ``target``, with its count of later duplicates."""
    preview_fields = struct("snapshot_id", "pos", "saved_at", "slug", "name", "rating")
    first_records = (
        records.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            min_by(preview_fields, struct(*RECORD_ORDER)).alias("first"),
            (F.count("*") - 1).alias("later_records"),
        )
    )
    return filter_new_records(first_records, target).select(
        "id", "first.*", "later_records"
    )


def preview_keys(records: DataFrame, target: DataFrame) -> DataFrame:
    """Preview each null-id record's surrogate key and count the records that collide with it."""
    # A surrogate key exceeds every earlier id, so all colliding records come later and are skipped.
    id_counts = records.groupBy(col("id").alias("assigned_id")).agg(
        F.count("*").alias("claims")
    )
    return (
        assign_keys(records, target, RECORD_ORDER)
        .join(records.filter(isnull("id")), list(RECORD_ORDER))
        .join(id_counts, "assigned_id", "left")
        .select(
            "snapshot_id",
            "pos",
            "name",
            "assigned_id",
            zeroifnull("claims").alias("displaced_records"),
        )
    )


def audit_load(records: DataFrame, target: DataFrame) -> DataFrame:
    """Count the records a load would insert or skip, by snapshot and reason."""
    used_ids = target.selectExpr("id", "'already_stored' AS fate").unionByName(
        assign_keys(records, target, RECORD_ORDER).selectExpr(
            "assigned_id AS id", "'displaced' AS fate"
        )
    )
    first_seen = (
        records.filter(isnotnull("id"))
        .groupBy("id")
        .agg(min_by("snapshot_id", struct(*RECORD_ORDER)).alias("first_snapshot_id"))
    )
    id_outcomes = checkpoint(first_seen.join(used_ids, "id", "left"))

    def count_records_if(condition: str, name: str) -> Column:
        return expr(f"sum(if({condition}, copies, 0))").alias(name)

    id_counts = records.groupBy("snapshot_id", "id").agg(F.count("*").alias("copies"))
    return (
        join_aggregate(id_counts, id_outcomes, "id", how="left")
        .groupBy("snapshot_id")
        .agg(
            F.sum("copies").alias("records"),
            expr("count_if(fate IS NULL AND snapshot_id = first_snapshot_id)").alias(
                "inserted"
            ),
            count_records_if("id IS NULL", "given_key"),
            count_records_if("fate = 'already_stored'", "already_stored"),
            count_records_if("fate = 'displaced'", "displaced"),
        )
        .selectExpr(
            "*",
            "records - inserted - given_key - already_stored - displaced AS repeated",
        )
    )


def growth_by_day(records: DataFrame, target: DataFrame) -> DataFrame:
    """Count records, distinct games, new games and cumulative known games per UTC day."""
    id_counts = records.groupBy(utc_date("saved_at").alias("saved_on"), "id").count()
    daily_totals = id_counts.groupBy("saved_on").agg(
        F.sum("count").alias("records"), F.count("id").alias("distinct_games")
    )
    first_seen = (
        records.filter(isnotnull("id"))
        .groupBy("id")
        .agg(utc_date(F.min("saved_at")).alias("saved_on"))
    )
    daily_new_games = (
        filter_new_records(first_seen, target)
        .groupBy("saved_on")
        .agg(F.count("*").alias("new_games"))
    )
    # An unpartitioned window is safe here: there is only one row per day.
    cumulative_new_games = F.sum("new_games").over(Window.orderBy("saved_on"))
    return (
        daily_totals.join(daily_new_games, "saved_on", "left")
        .fillna(0, "new_games")
        .withColumn(
            "known_games", cumulative_new_games + target.agg(F.count("*")).scalar()
        )
    )
