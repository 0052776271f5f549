"""Parse game records from JSON text into typed fields.

A *raw* record is a struct with a permissive schema: numbers stay VARIANT and arrays stay JSON
text. A type mismatch therefore affects only that field, never the whole record, and input validity
doesn't depend on which fields are read. Numbers that don't fit in a decimal are preserved as
strings.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    from_json,
    get,
    lit,
    map_entries,
    reverse,
    struct,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from gameshelf.functions.catalog import NO_DESCRIPTION
from gameshelf.functions.evaluation import column_or_name, let
from gameshelf.functions.json_text import (
    DECIMAL_DIGITS,
    DOUBLE_DIGITS,
    UNLIMITED_STRING_OPTIONS,
    add_members,
    mark_strings,
    parse_strictly,
    quote_long_numbers,
    to_json_object,
)
from gameshelf.functions.numbers import to_double, to_integer
from gameshelf.schemas import RECORD, to_struct_ddl

INTEGER_FIELDS = ("id", "metacritic", "playtime")
NUMBER_FIELDS = ("id", "rating", "metacritic", "playtime")
ARRAY_FIELDS = ("parent_platforms", "genres")

# Only VARIANT distinguishes an explicit null description from a missing key.
_VARIANT_FIELDS = (*NUMBER_FIELDS, "description")


def parse_record(text: Column | str, fields: Iterable[str] = RECORD) -> Column:
    """Parse ``text`` into a raw record; null unless it is a valid JSON object."""
    return _parse_record(text, tuple(fields))


def parse_records(text: Column | str, fields: Iterable[str] = RECORD) -> Column:
    """Parse ``text`` into raw records; null unless it is a valid JSON array of objects or nulls."""
    return _parse_records(text, tuple(fields))


@column_or_name
def _parse_record(text: Column, fields: tuple[str, ...]) -> Column:
    if not set(fields) & set(_VARIANT_FIELDS):
        return parse_strictly(text, _raw_schema(fields))
    parsed = parse_strictly(
        _preserve_number_precision(text, fields), _raw_schema(fields)
    )
    return coalesce(
        parsed, _parse_field_by_field(quote_long_numbers(text, DOUBLE_DIGITS), fields)
    )


@column_or_name
def _parse_records(text: Column, fields: tuple[str, ...]) -> Column:
    parsed = parse_strictly(
        _preserve_number_precision(text, fields), f"ARRAY<{_raw_schema(fields)}>"
    )
    items = from_json(
        quote_long_numbers(text, DOUBLE_DIGITS),
        "ARRAY<STRING>",
        UNLIMITED_STRING_OPTIONS,
    )
    fallback = transform(items, lambda item: _parse_field_by_field(item, fields))
    is_valid = parse_strictly(text, "ARRAY<STRUCT<>>").isNotNull()
    return coalesce(parsed, when(is_valid, fallback))


def _raw_schema(fields: Iterable[str]) -> str:
    return to_struct_ddl(
        {f: "VARIANT" if f in _VARIANT_FIELDS else "STRING" for f in fields}
    )


def _preserve_number_precision(text: Column, fields: Iterable[str]) -> Column:
    return (
        quote_long_numbers(text, DECIMAL_DIGITS)
        if set(fields) & set(NUMBER_FIELDS)
        else text
    )


def _parse_field_by_field(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse any valid JSON object into a raw record, even if Spark rejects a value as VARIANT.

    Spark rejects objects with duplicate keys. Such values are kept as JSON text.
    """

    def parse_members(source: Column) -> Column:
        return map_entries(parse_strictly(source, "MAP<STRING, STRING>"))

    def with_variant(member: Column, marked: Column) -> Column:
        value = coalesce(member["value"], lit("null"))
        parsed = when(marked["value"].startswith(" "), None).otherwise(
            try_parse_json(value)
        )
        return member.withField("variant", coalesce(parsed, value.cast("variant")))

    def build_record(reversed_members: Column) -> Column:
        def get_value(field: str) -> Column:
            values = reversed_members[
                "variant" if field in _VARIANT_FIELDS else "value"
            ]
            return get(
                values, array_position(reversed_members["key"], field).cast("int") - 1
            )

        return when(
            reversed_members.isNotNull(),
            struct(*(get_value(f).alias(f) for f in fields)),
        )

    members = zip_with(
        parse_members(text), parse_members(mark_strings(text)), with_variant
    )
    return let(reverse(members), build_record)


@column_or_name
def typed_field(raw: Column, field: str) -> Column:
    """Cast a raw record field to its declared type; null if it is missing or can't be cast."""
    value = raw[field]
    if field in INTEGER_FIELDS:
        return to_integer(value)
    if field in NUMBER_FIELDS:
        return to_double(value)
    if field in ARRAY_FIELDS:
        return from_json(value, RECORD[field])
    return value.cast("string")


def typed_fields(raw: Column | str, fields: Iterable[str] = RECORD) -> list[Column]:
    """Apply ``typed_field`` to each field, aliasing the result to the field name."""
    return [typed_field(raw, field).alias(field) for field in fields]


@column_or_name
def description_or_default(raw: Column) -> Column:
    """Return the description, or a placeholder if the key is missing. Explicit nulls are kept."""
    description = raw["description"]
    return when(description.isNull(), NO_DESCRIPTION).otherwise(
        description.cast("string")
    )


@column_or_name
def narrow_record(raw: Column) -> Column:
    """Serialize a detail record as JSON with exactly the eleven ``RECORD`` keys and raw values."""
    scalars = (
        raw[f].alias(f) for f in RECORD if f not in (*ARRAY_FIELDS, "description")
    )
    description = description_or_default(raw).alias("description")

    def json_array_or_null(text: Column) -> Column:
        return when(
            parse_strictly(text, "ARRAY<STRUCT<>>").isNotNull(), text
        ).otherwise("null")

    return add_members(
        to_json_object(*scalars, description),
        **{field: json_array_or_null(raw[field]) for field in ARRAY_FIELDS},
    )
