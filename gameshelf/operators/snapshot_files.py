"""Validate and parse JSON array files. Each file is accepted or rejected as a whole."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from gameshelf.functions.evaluation import column_or_name, evaluate_once
from gameshelf.functions.json_text import is_json
from gameshelf.functions.numbers import misfit_reason, to_integer
from gameshelf.functions.records import (
    INTEGER_FIELDS,
    NUMBER_FIELDS,
    parse_records,
    typed_fields,
)
from gameshelf.schemas import RECORD
from gameshelf.scratch import stage


def inspect_files(files: DataFrame, fields: Iterable[str] = RECORD) -> DataFrame:
    """Validate each file, adding its ``verdict``, raw ``items`` and their count in ``records``.

    The verdict is 'missing', 'malformed' (not JSON), 'not_records' (not an array of objects),
    'bad_id' (an id is not a 64-bit integer) or 'ok'. ``fields`` must include the id.
    Only rejected files keep their ``content``.
    """
    verdict = (
        when(isnull("content"), "missing")
        .when(~is_valid_utf8("content"), "malformed")
        .when(isnull("items") & ~is_json("content"), "malformed")
        .when(isnull("items") | exists("items", isnull), "not_records")
        .when(_has_bad_id("items"), "bad_id")
        .otherwise("ok")
    )
    return (
        files.withColumn("items", evaluate_once(parse_records("content", fields)))
        .withColumn("verdict", evaluate_once(verdict))
        .withColumns(
            {
                "records": expr(
                    "if(verdict IN ('ok', 'bad_id'), bigint(size(items)), NULL)"
                ),
                "content": expr("if(verdict = 'ok', NULL, content)"),
            }
        )
    )


def read_files(files: DataFrame) -> DataFrame:
    """Run ``inspect_files`` and cast valid files' ``items``, staged to avoid recomputation."""
    typed = when(col("verdict") == "ok", _typed_items("items"))
    return stage(inspect_files(files).withColumn("items", typed))


@column_or_name
def _typed_items(items: Column) -> Column:
    return transform(items, lambda item: struct(*typed_fields(item)))


@column_or_name
def _has_bad_id(items: Column) -> Column:
    raw_ids = items["id"].cast("ARRAY<STRING>")
    return exists(
        raw_ids, lambda raw_id: raw_id.isNotNull() & to_integer(raw_id).isNull()
    )


def rejected_files(inspected: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their verdict and content."""
    rejected = inspected.filter("verdict != 'ok'")
    return rejected.select("file_id", "file_name", "saved_at", "content", "verdict")


def accepted_records(parsed_files: DataFrame) -> DataFrame:
    """Return the records parsed by ``read_files``, each with its 0-based ``pos`` in the file."""
    return _explode_items(parsed_files).select("file_id", "saved_at", "pos", "item.*")


def find_uncastable_values(inspected: DataFrame) -> DataFrame:
    """Return the values in parseable files that become null when cast to their numeric type."""
    values = [
        struct(
            lit(field).alias("field"), expr(f"string(item.{field})").alias("raw_value")
        )
        for field in NUMBER_FIELDS
    ]
    reason = when(
        col("field").isin(*INTEGER_FIELDS), misfit_reason("raw_value", integer=True)
    ).otherwise(misfit_reason("raw_value", integer=False))
    return (
        _explode_items(inspected.filter("verdict IN ('ok', 'bad_id')"))
        .select("file_id", "pos", inline(array(*values)))
        .select("file_id", "pos", "field", reason.alias("reason"), "raw_value")
        .filter(isnotnull("reason"))
    )


def _explode_items(files: DataFrame) -> DataFrame:
    return files.select("file_id", "saved_at", posexplode("items").alias("pos", "item"))
