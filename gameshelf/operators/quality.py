"""Data quality checks for the stored catalog, which is loaded without validation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    encode,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from gameshelf.functions.catalog import (
    METACRITIC_RANGE,
    RATING_RANGE,
    is_calendar_date,
    lacks_description,
)
from gameshelf.operators.graphs import connected_components
from gameshelf.operators.joins import join_aggregate

# Spreadsheet cell limits: UTF-16 code units for text, significant digits for numbers.
MAX_CELL_CODE_UNITS = 32_767
MAX_CELL_DIGITS = 15

_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and distinct counts and maximum string length."""
    cells = df.select(
        inline(array(*(_to_comparable_text(name, dtype) for name, dtype in df.dtypes)))
    )
    stats = (
        cells.groupBy("column_name", "value", "length")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            expr("sum(count) FILTER (WHERE value IS NULL)").alias("null_values"),
            count("value").alias("distinct_values"),
            expr("sum(count) FILTER (WHERE length = 0)").alias("empty_values"),
            F.max("length").cast("bigint").alias("max_length"),
        )
    )
    names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        names.join(stats, "column_name", "left")
        .fillna(0, ["total_rows", "null_values", "distinct_values"])
        .withColumn("empty_values", when(is_string, zeroifnull("empty_values")))
    )


def _to_comparable_text(name: str, dtype: str) -> Column:
    """Normalize a value to a comparable string. Long strings are shuffled as SHA-256 digests."""
    if dtype == "string":
        value = (
            f"if(octet_length({name}) < {_DIGEST_LENGTH}, {name}, sha2({name}, 256))"
        )
        length = f"length({name})"
    else:
        # Adding 0 normalizes -0.0 to 0.0.
        value, length = f"string({name} + 0)", "int(NULL)"
    return expr(
        f"struct('{name}' AS column_name, {value} AS value, {length} AS length)"
    )


def find_violations(games: DataFrame) -> DataFrame:
    """Return one row per game and violated rule."""
    date = col("datereleased")
    rules = {
        "no_name": expr("name IS NULL OR name = ''"),
        "bad_date": (date != "") & ~is_calendar_date(date),
        "rating_range": ~col("rating").between(*RATING_RANGE),
        "metacritic_range": ~col("metacritic").between(*METACRITIC_RANGE),
        "negative_playtime": col("playtime") < 0,
        "no_description": lacks_description("description"),
    }
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    row_violations = games.select("id", explode(violations).alias("violation")).dropna(
        subset="violation"
    )

    slugs = games.filter("slug != ''").select("id", "slug")
    duplicates = slugs.groupBy("slug").count().filter("count > 1")
    slug_violations = join_aggregate(slugs, duplicates, "slug").selectExpr(
        "id", "'shared_slug' AS violation"
    )
    return row_violations.unionByName(slug_violations)


def find_spreadsheet_hazards(df: DataFrame) -> DataFrame:
    """Find values that a spreadsheet would corrupt, with one row per ``id``, column and hazard.

    CSV files are untyped, so numeric strings are treated as numbers.
    """

    def build_string_checks(cell: Column) -> dict[str, Column]:
        is_number = cell.rlike(
            r"^[-+]?([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
        )
        digits = btrim(regexp_replace(cell, r"[eE].*|[-+.]", ""), lit("0"))
        return {
            "cut_off": F.length(encode(cell, "UTF-16BE")) > 2 * MAX_CELL_CODE_UNITS,
            "formula": cell.rlike("^[-=+@]") & ~is_number,
            "control_character": cell.rlike(r"[\x00-\x1f](?<![\t\n\r])"),
            "rounded": is_number & (F.length(digits) > MAX_CELL_DIGITS),
            "leading_zeros": is_number & cell.rlike("^[-+]?0[0-9]"),
        }

    checks_by_type = {
        "string": build_string_checks,
        "bigint": lambda cell: {
            "rounded": build_string_checks(cell.cast("string"))["rounded"]
        },
        "double": lambda cell: {"not_a_number": ~(F.abs(cell) < math.inf)},
    }
    hazards = (
        when(
            condition,
            struct(lit(name).alias("column_name"), lit(hazard).alias("hazard")),
        )
        for name, dtype in df.dtypes
        if dtype in checks_by_type
        for hazard, condition in checks_by_type[dtype](col(name)).items()
    )
    return df.select("id", inline(array(*hazards))).dropna(subset="hazard")


def group_by_slug(pairs: DataFrame) -> DataFrame:
    """Group ids into connected components by shared slug, given (id, slug) pairs."""
    valid_pairs = pairs.filter(isnotnull("id"))
    slugs = valid_pairs.filter("slug != ''").select("id", "slug")
    # Linking each id to its slug's minimum id gives the same components as linking all pairs.
    hubs = slugs.groupBy("slug").agg(
        F.min("id").alias("hub"), F.max("id").alias("largest")
    )
    edges = join_aggregate(
        slugs.distinct(), hubs.filter("hub < largest"), "slug"
    ).select("id", "hub")

    members = connected_components(edges).selectExpr("node AS id", "root AS group_id")
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = join_aggregate(members, sizes, "group_id").unionByName(
        sizes.withColumn("id", col("group_id"))
    )
    return (
        valid_pairs.select("id")
        .distinct()
        .join(grouped, "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
