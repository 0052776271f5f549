"""Column expressions for catalog fields: name lists, years, score validation and placeholders."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    split,
    substring_index,
    transform,
    when,
)

from gameshelf.functions.evaluation import column_or_name

# Placeholders a harvest stores for a missing description and for a failed lookup.
NO_DESCRIPTION = "No description available"
FAILED_DESCRIPTION = "Failed to retrieve description"

NAME_SEPARATOR = ", "

RATING_RANGE = (0, 5)
METACRITIC_RANGE = (0, 100)


@column_or_name
def year_text(released: Column) -> Column:
    """Extract the text before the first "-" without validation; null for null or empty input."""
    return when(released != "", substring_index(released, "-", 1))


@column_or_name
def year_number(year: Column) -> Column:
    """Cast ``year`` to an integer if it is exactly four digits, otherwise return null."""
    return when(year.rlike(r"^[0-9]{4}\z"), year.try_cast("int"))


def is_calendar_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict yyyy-MM-dd format, years 0001 to 9999."""
    well_formed = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return well_formed & text.try_cast("date").isNotNull()


def join_names(names: Column | str) -> Column:
    """Join an array of names, skipping nulls. Return an empty string if there are no names."""
    return concat_ws(NAME_SEPARATOR, names)


def split_names(joined: Column | str) -> Column:
    """Split a delimited string into distinct, non-empty names. Null yields an empty array."""
    names = split(coalesce(joined, lit("")), NAME_SEPARATOR)
    return array_distinct(array_remove(names, ""))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase runs of Unicode letters."""
    return transform(regexp_extract_all(text, lit(r"\p{L}+"), 0), lower)


@column_or_name
def lacks_description(description: Column) -> Column:
    """Check whether a description is null, empty or a placeholder."""
    return description.isNull() | description.isin(
        "", NO_DESCRIPTION, FAILED_DESCRIPTION
    )


def valid_rating() -> Column:
    """Return ``rating`` if it is in range, otherwise null. A 0 means unrated and becomes null."""
    rating = col("rating")
    unrated, max_rating = RATING_RANGE
    return when((rating > unrated) & (rating <= max_rating), rating)


def valid_metacritic() -> Column:
    """Return ``metacritic`` if it is in range, otherwise null."""
    score = col("metacritic")
    return when(score.between(*METACRITIC_RANGE), score)


def valid_playtime() -> Column:
    """Return ``playtime`` if it is positive, otherwise null."""
    hours = col("playtime")
    return when(hours > 0, hours)


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    names = (
        expr(f"if({left}.{field} <=> {right}.{field}, NULL, '{field}')")
        for field in fields
    )
    return concat_ws(",", *names)
