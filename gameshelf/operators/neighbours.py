"""Top-rated games and nearest-neighbour search by genre.

Games with identical comparison features share a *profile*. Neighbours are computed once per
profile and joined back to its games, so games with the same profile add no search cost.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from gameshelf.functions.catalog import split_names, valid_rating
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.picking import keep_top
from gameshelf.scratch import stage, stage_with_metrics

# Maximum subsets enumerated per genre set in each pass. Later passes run only if worth the cost.
SUBSET_BUDGETS = (256, 1_024, 4_096, 16_384)
# Candidates that share a genre are salted into buckets of about this size.
CANDIDATES_PER_PART = 1_000

_ROUNDING_TOLERANCE = 1e-9


def top_rated_by_platform_and_genre(games: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` top-rated games for each platform and genre."""
    exploded = (
        games.filter(valid_rating().isNotNull())
        .withColumn("platform", explode(split_names("platforms")))
        .withColumn("genre", explode(split_names("genres")))
    )
    order = [desc("rating"), desc_nulls_last("metacritic"), "id"]
    top_rated = keep_top(exploded, ["platform", "genre"], order, count)
    return top_rated.select(
        "platform", "genre", "place", "id", "name", "rating", "metacritic"
    )


def nearest_by_genre(games: DataFrame, count: int = 5) -> DataFrame:
    """Return each game's exact ``count`` nearest rated neighbours by genre Jaccard similarity."""
    members = games.select(
        "id",
        valid_rating().alias("rating"),
        sort_array(split_names("genres")).alias("profile"),
    ).filter("size(profile) > 0")
    # Keep one extra candidate, because a game may match itself.
    renamed = members.withColumnRenamed("id", "similar_id")
    top_rated = stage(keep_top(renamed, ["profile"], _rating_order(), count + 1))
    profiles = top_rated.filter("place = 1").select("profile")
    candidates = top_rated.filter(isnotnull("rating")).selectExpr(
        "profile AS offered", "size(profile) AS breadth", "similar_id", "rating"
    )
    nearest = assign_top_candidates(
        members,
        _generate_candidates(profiles, candidates, count + 1),
        _similarity_order(),
        count,
    )
    return nearest.select("id", "place", "similar_id", "similarity")


def assign_top_candidates(
    members: DataFrame, candidates: DataFrame, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Join each member (``id``) to its ``profile``'s top ``count`` candidates, excluding itself."""
    entry = struct("place", "similar_id", "similarity")
    top_candidates = (
        keep_top(candidates, ["profile"], order, count + 1)
        .groupBy("profile")
        .agg(sort_array(collect_list(entry)).alias("shortlist"))
    )
    neighbours_sql = (
        f"slice(filter(shortlist, entry -> entry.similar_id != id), 1, {count})"
    )
    return (
        join_aggregate(members, top_candidates, "profile")
        .selectExpr(*members.columns, f"posexplode({neighbours_sql}) AS (index, entry)")
        .selectExpr(
            *members.columns,
            "index + 1 AS place",
            "entry.similar_id",
            "entry.similarity",
        )
    )


def _rating_order() -> list[Column | str]:
    return [desc_nulls_last("rating"), "similar_id"]


def _similarity_order() -> list[Column | str]:
    return [desc("similarity"), *_rating_order()]


def _generate_candidates(
    profiles: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return scored candidates guaranteed to include each profile's top ``count``.

    Genre sets are joined on shared subsets, largest first, which is exhaustive for up to eight
    genres. Larger sets can leave search gaps, resolved by the cheaper of two exact methods:
    enumerating more subsets, or prefix filtering on the profile's rarest genres.
    """
    size_counts = dict(profiles.groupBy(F.size("profile")).count().collect())
    results, pending = [], profiles
    for budget in SUBSET_BUDGETS:
        depths = {size: _max_subset_depth(size, budget) for size in size_counts}
        results.append(_candidates_by_subset(pending, candidates, depths, count))
        num_incomplete = sum(
            n for size, n in size_counts.items() if depths[size] < size - 1
        )
        if not num_incomplete:
            break
        results[-1] = stage(
            keep_top(results[-1].distinct(), ["profile"], _similarity_order(), count)
        )
        gaps, metrics = stage_with_metrics(
            _find_search_gaps(
                pending, results[-1].filter(col("place") == count), candidates, depths
            ),
            pairs=zeroifnull(F.sum("holders")),
        )
        if (
            metrics["pairs"] <= 4 * budget * num_incomplete
            or budget == SUBSET_BUDGETS[-1]
        ):
            results.append(_candidates_by_genre(gaps, candidates, count))
            break
        pending = gaps.select("profile").distinct()
    return reduce(
        DataFrame.unionByName, (df.drop("place") for df in results)
    ).distinct()


def _max_subset_depth(size: int, budget: int) -> int:
    """Return how many genres a subset may omit while enumerating at most ``budget`` subsets."""
    depth, num_subsets = 0, 1
    while (
        depth < size - 1
        and (num_subsets := num_subsets + comb(size, depth + 1)) <= budget
    ):
        depth += 1
    return depth


def _depth_lookup_sql(size: str, depths: Mapping[int, int]) -> str:
    return (
        f"map(0, 0{''.join(f', {n}, {depth}' for n, depth in depths.items())})[{size}]"
    )


def _candidates_by_subset(
    profiles: DataFrame, candidates: DataFrame, depths: Mapping[int, int], count: int
) -> DataFrame:
    """Join profiles to candidates on shared genre subsets and score the pairs.

    For a given subset and genre count, only the top-rated candidates can rank in the result.
    """

    def explode_subsets(column: str) -> Column:
        min_size = f"size({column}) - {_depth_lookup_sql(f'size({column})', depths)}"
        smaller_sets = f"transform(filter(sets, s -> size(s) > {min_size}), s -> array_remove(s, name))"
        subsets = f"aggregate({column}, array({column}), (sets, name) -> sets || {smaller_sets})"
        return explode(expr(subsets))

    exploded = candidates.withColumn("shared", explode_subsets("offered"))
    top_rated = keep_top(exploded, ["shared", "breadth"], _rating_order(), count)
    return _scored(
        join_aggregate(
            profiles.withColumn("shared", explode_subsets("profile")),
            top_rated,
            "shared",
        )
    )


def _find_search_gaps(
    profiles: DataFrame,
    thresholds: DataFrame,
    candidates: DataFrame,
    depths: Mapping[int, int],
) -> DataFrame:
    """Return the ``breadth``, ``genre`` and count of candidates each profile may have missed.

    To reach the current top-k similarity threshold, a candidate must share ``needed`` genres. If
    both sets enumerated their subsets of that size, none was missed. Otherwise prefix filtering
    applies: it must have one of the profile's genres other than the ``needed - 1`` most common.
    """
    min_overlap = (
        "zeroifnull(similarity / (1 + similarity)) * (size(profile) + breadth)"
    )
    min_sizes = (
        f"{size} - {_depth_lookup_sql(size, depths)}"
        for size in ("size(profile)", "breadth")
    )
    unresolved = (
        profiles.join(thresholds.select("profile", "similarity"), "profile", "left")
        .withColumn("breadth", explode(lit(list(depths))))
        .withColumn(
            "needed", expr(f"greatest(ceil({min_overlap} - {_ROUNDING_TOLERANCE}), 1)")
        )
        .filter("needed <= least(size(profile), breadth)")
        .filter(f"needed < greatest({', '.join(min_sizes)})")
        .withColumn("genre", explode("profile"))
    )
    frequency_window = Window.partitionBy("profile", "breadth").orderBy(
        "holders", "genre"
    )
    return (
        join_aggregate(
            unresolved,
            _count_candidates_by_genre(candidates),
            "genre",
            "breadth",
            how="left",
        )
        .withColumn("rarer", collect_list("genre").over(frequency_window))
        .filter("holders IS NOT NULL AND size(rarer) <= size(profile) - needed + 1")
    )


def _count_candidates_by_genre(candidates: DataFrame) -> DataFrame:
    by_genre = candidates.select(explode("offered").alias("genre"), "breadth")
    return by_genre.groupBy("genre", "breadth").agg(F.count("*").alias("holders"))


def _candidates_by_genre(
    gaps: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the top candidates in the search gaps, matching only on the rarest shared genre."""
    num_buckets = f"ceil(holders / {CANDIDATES_PER_PART})"
    by_genre = candidates.withColumn("genre", explode("offered"))
    salted = join_aggregate(
        by_genre, _count_candidates_by_genre(candidates), "genre", "breadth"
    ).withColumn("part", expr(f"pmod(xxhash64(similar_id), {num_buckets})"))
    pairs = (
        gaps.withColumn("part", expr(f"explode(sequence(0L, {num_buckets} - 1))"))
        .join(salted, ["genre", "breadth", "part"])
        .filter("size(array_intersect(profile, offered)) >= needed")
        .filter("size(array_intersect(rarer, offered)) = 1")
    )
    return keep_top(_scored(pairs), ["profile"], _similarity_order(), count)


def _scored(pairs: DataFrame) -> DataFrame:
    jaccard = (
        "size(array_intersect(profile, offered)) / size(array_union(profile, offered))"
    )
    return pairs.selectExpr(
        "profile", "similar_id", "rating", f"{jaccard} AS similarity"
    )
