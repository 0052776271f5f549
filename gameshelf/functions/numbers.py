"""Parse and validate loosely typed numbers such as ``92``, ``92.0`` and ``"92"``.

Every function accepts a VARIANT column. All except ``json_integer`` also accept a STRING column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    when,
)

from gameshelf.functions.evaluation import column_or_name

# JSON number grammar, with capture groups for the integer part, fraction and exponent.
_NUMBER = r"^-?(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_PLAIN_INTEGER = r"^-?(?:0|[1-9][0-9]*)\z"
# Zero is a special case: a cast infers magnitude from the exponent and would reject 0e38.
_ZERO = r"^-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?\z"


@column_or_name
def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer literal that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def to_double(value: Column) -> Column:
    """Cast a number or numeric string to a double; null for any other value."""
    text = value.cast("string")
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def to_integer(value: Column) -> Column:
    """Cast a number or numeric string to a bigint; null unless it is integral and in range."""
    text = value.cast("string")
    exact_value = text.try_cast("decimal(38,0)").try_cast("bigint")
    return (
        when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_NUMBER) & _is_integral(text), exact_value)
    )


@column_or_name
def misfit_reason(value: Column, integer: bool) -> Column:
    """Return the reason a value is invalid for a numeric column; null if it is valid or null."""
    text = value.cast("string")
    reason = when(text.isNull(), None).when(~text.rlike(_NUMBER), "not_number")
    if not integer:
        return reason
    return (
        reason.when(to_integer(text).isNotNull(), None)
        .when(_is_integral(text), "too_large")
        .otherwise("fraction")
    )


def _is_integral(text: Column) -> Column:
    """Check whether a number is integral from its digits, as any cast can lose a tiny fraction."""
    int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    num_digits = length(regexp_replace(concat(int_part, fraction), "(?<!0)0+$", ""))
    shift = coalesce(exponent.try_cast("double"), lit(0.0))
    return num_digits <= greatest(length(int_part) + shift, lit(0.0))
