"""Extract fields of the API's detail records that loads don't store."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_element_at, when

from gameshelf.functions.evaluation import let, evaluate_once
from gameshelf.functions.json_text import typed_members
from gameshelf.functions.numbers import to_double, to_integer
from gameshelf.operators.listing import STATUS_IS_OK
from gameshelf.schemas import RESPONSE_ORDER

_FIELD_SPEC_PATTERN = re.compile(
    r"([A-Za-z]\w*):(integer|number|text)(?::(.+))?", re.ASCII
)


class ExtraField(NamedTuple):
    """A top-level JSON key and its type. For object values, the nested key ``inner`` is read."""

    name: str
    kind: str
    inner: str | None = None

    @classmethod
    def parse(cls, spec: str) -> "ExtraField":
        if not (match := _FIELD_SPEC_PATTERN.fullmatch(spec)):
            raise ValueError(
                f"not KEY:integer, KEY:number or KEY:text, then :INNER: {spec!r}"
            )
        return cls(*match.groups())


def latest_values(responses: DataFrame, fields: Sequence[ExtraField]) -> DataFrame:
    """Return each field per requested ``id``, from the latest successful lookup that has its key.

    A null or invalid value in that response yields null. Bodies are parsed map-side, and each task
    shuffles one small row per game, however often that game was looked up.
    """
    parsed = responses.filter(STATUS_IS_OK).withColumn(
        "members", evaluate_once(typed_members("body"))
    )
    parsed = parsed.withColumnRenamed("request_id", "id")
    versions = parsed.select(
        "id", *(_timestamped_value(field).alias(field.name) for field in fields)
    )
    return versions.groupBy("id").agg(
        *(F.max(f.name)["value"].alias(f.name) for f in fields)
    )


def _timestamped_value(field: ExtraField) -> Column:
    """Return a struct of the response's sort columns and field value; null if the key is absent."""

    def cast_value(member: Column) -> Column:
        if field.kind == "text":
            return when(member["type"] == "string", member["text"])
        return (to_integer if field.kind == "integer" else to_double)(member["text"])

    def with_timestamp(member: Column) -> Column:
        value = cast_value(member)
        if field.inner:
            nested = _last(typed_members(member["text"]), field.inner)
            value = when(member["type"] == "object", let(nested, cast_value)).otherwise(
                value
            )
        return when(member.isNotNull(), struct(*RESPONSE_ORDER, value.alias("value")))

    return let(_last(col("members"), field.name), with_timestamp)


def _last(members: Column, key: str) -> Column:
    return try_element_at(
        F.filter(members, lambda member: member["key"] == key), lit(-1)
    )
