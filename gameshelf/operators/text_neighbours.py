"""Exact nearest-neighbour search over game descriptions by TF-IDF cosine similarity.

Duplicate texts, and texts that differ only in terms unique to them, share a ``profile``. They rank
all neighbours identically, so the search runs on one representative per profile.

Terms are sorted in one global order, rarest first. A term's *suffix* is the part of a text's vector
from that term on, and its *suffix norm* (``rest``) is relative to the norm of the whole vector. A
cosine is bounded by the product of the two suffix norms at the first shared term (Anastasiu and
Karypis, "L2AP", 2014). For a matching pair, that term is therefore a *prefix term* in both texts
(suffix norm >= threshold) and ``strong`` in at least one (suffix norm >= sqrt(threshold)).

Most terms are strong in few texts, and each prefix term is joined only to those, so the work is
linear in the catalog size. The other terms are ``hot``, as all common words are in a large catalog.
Texts with a hot term in their prefix form a *block* (``circle``), to which each contributes its
suffix. A task compares the block's *probe* texts (``host``), in which the term is strong, with all
its texts, and returns only each text's top neighbours. Computation is quadratic in the block size,
but the full list of pairs is never shuffled or stored. Oversized blocks are split into *stripes*.

A text is *long* if it has a hot prefix term and more blocks than the number of stripes needed for
all such texts. Comparing it with all of them is cheaper, so it probes a single general block instead.

The dot product of two suffixes is exact at the pair's first shared term and a lower bound at any
other. A candidate pruned in one block is thus either outranked or found elsewhere, so no neighbour
is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    expr,
    inline,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gameshelf.functions.catalog import lacks_description, words
from gameshelf.functions.evaluation import evaluate_once
from gameshelf.operators.joins import join_aggregate
from gameshelf.operators.neighbours import assign_top_candidates
from gameshelf.operators.picking import keep_top
from gameshelf.operators.word_products import (
    DECIMALS,
    ROUNDING_TOLERANCE,
    find_top_neighbours,
)
from gameshelf.scratch import checkpoint, stage, stage_with_metrics
from gameshelf.shipping import ship_package

# Performance tuning only: none of these values affects the result.
# A term is hot if it is strong in more texts than this.
HOT_TEXTS = 64
# A task holds two stripes of about this many terms, and multiplies them in batches of texts.
STRIPE_WORDS = 500_000
BLOCK_TEXTS = 1024
# A text with at most this many blocks is never treated as long.
FEW_CIRCLES = 16
# Number of most common terms whose document frequencies are broadcast.
COMMON_WORDS = 50_000

# Fixed overhead per text, measured in terms, which caps the number of texts in a stripe.
_TEXT_WORDS = 16
_TILE_KEY = ("circle", "host_stripe", "guest_stripe")
_PRODUCTS_SCHEMA = "profile STRING, other STRING, product DOUBLE"


def nearest_by_description(
    games: DataFrame, count: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return up to ``count`` neighbours per game with an exact cosine of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = stage(
        _compute_term_weights(
            checkpoint(
                _build_bags_of_words(games.filter(~lacks_description("description")))
            )
        )
    )
    members = texts.select("id", "profile", "norm", "mass")
    # Within a profile, the texts with the smallest norms are the most similar to any other text.
    top_members = stage(keep_top(members, ["profile"], ["norm", "id"], count + 1))

    cross_profile = _find_candidate_neighbours(
        texts,
        top_members.filter("place = 1"),
        threshold - ROUNDING_TOLERANCE,
        count + 1,
    )
    same_profile = top_members.filter("place = 2").selectExpr(
        "profile", "profile AS other", "mass AS product"
    )
    pairs = cross_profile.unionByName(same_profile)
    neighbours = top_members.selectExpr("profile AS other", "id AS similar_id", "norm")
    # Only partly normalized: this is divided by the query game's own norm below.
    candidates = pairs.join(neighbours, "other").withColumn(
        "similarity", expr("product / norm")
    )
    order = [F.round("similarity", DECIMALS).desc(), "similar_id"]
    cosine = F.round(expr("similarity / norm"), DECIMALS)
    return (
        assign_top_candidates(members, candidates, order, count)
        .select("id", "similar_id", cosine.alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def _build_bags_of_words(games: DataFrame) -> DataFrame:
    """Build each game's ``bag`` of hashed terms and their counts, without a shuffle."""
    terms = sort_array(transform(words("description"), lambda word: xxhash64(word)))
    run_end_fn = "(term, i) -> if(term = get(terms, i + 1), NULL, i)"
    term_count_fn = "(last, n) -> struct(terms[last] AS term, last - nvl(get(ends, n - 1), -1) AS count)"
    return (
        games.select("id", terms.alias("terms"))
        .selectExpr("*", f"array_compact(transform(terms, {run_end_fn})) AS ends")
        .selectExpr("id", f"transform(ends, {term_count_fn}) AS bag")
    )


def _compute_term_weights(bags: DataFrame) -> DataFrame:
    """Compute each text's TF-IDF ``weights``, ``norm`` and ``profile``.

    ``terms`` holds only shared terms, rarest first. ``mass`` is the sum of their squared weights.
    """
    num_texts = bags.count()
    shared_term = expr("if(games > 1, struct(games, term, count), NULL)")
    return (
        _with_document_frequencies(bags.select("id", inline("bag")))
        .filter(col("games") < num_texts)
        .groupBy("id")
        .agg(
            sort_array(collect_list(shared_term)).alias("entries"),
            expr("sum(if(games > 1, 0, bigint(count) * count)) AS own_squares"),
        )
        .filter("size(entries) > 0")
        .withColumn(
            "weights",
            expr(f"transform(entries, e -> e.count * ln({num_texts} / e.games))"),
        )
        .withColumn("mass", expr("aggregate(weights, 0D, (sum, w) -> sum + w * w)"))
        .selectExpr(
            *("id", "entries.term AS terms", "weights", "mass"),
            f"sqrt(mass + own_squares * pow(ln({num_texts}), 2)) AS norm",
            "hex(xxhash64(1, entries)) || hex(xxhash64(2, entries)) AS profile",
        )
    )


def _with_document_frequencies(term_counts: DataFrame) -> DataFrame:
    """Add each term's document frequency as ``games``. Only the rarer terms need a shuffle join."""
    frequencies = stage(term_counts.groupBy("term").agg(F.count("*").alias("games")))
    common = broadcast(stage(frequencies.orderBy(desc("games")).limit(COMMON_WORDS)))
    rare = join_aggregate(
        term_counts.join(common, "term", "left_anti"), frequencies, "term"
    )
    return term_counts.join(common, "term").unionByName(rare)


def _find_candidate_neighbours(
    texts: DataFrame, queries: DataFrame, min_cosine: float, count: int
) -> DataFrame:
    """Return profile pairs and their dot ``product``, covering each profile's top ``count``."""
    prefixes, metrics = stage_with_metrics(
        _with_blocking_keys(_prefix_terms(texts, queries, min_cosine)),
        stripes=_stripe_count("general"),
    )
    prefixes = prefixes.withColumn(
        "is_long", col("circles") > max(FEW_CIRCLES, metrics["stripes"])
    )
    scored_pairs = _direct_products(_pairs_by_lead(prefixes, min_cosine), texts)
    both_directions = (
        "array(struct(profile, other), struct(other AS profile, profile AS other))"
    )
    pairs = scored_pairs.filter(col("cosine") >= min_cosine).selectExpr(
        f"inline({both_directions})", "product"
    )
    if not metrics["stripes"]:
        return pairs
    ship_package(texts.sparkSession)
    block_pairs = _pairs_by_block(
        prefixes.filter("hot OR general"), texts, min_cosine, count
    )
    return _products(pairs.unionByName(block_pairs))


def _prefix_terms(texts: DataFrame, queries: DataFrame, min_cosine: float) -> DataFrame:
    """Return the query texts' prefix terms with suffix norm (``rest``) and length (``tail``)."""
    in_prefix = f"int(so_far.mass >= pow({min_cosine} * norm, 2))"
    merge_fn = f"(so_far, w) -> struct(so_far.mass - w * w AS mass, so_far.n + {in_prefix} AS n)"
    prefix_length = f"aggregate(weights, struct(mass, 0 AS n), {merge_fn}).n"
    entries = f"posexplode(slice(arrays_zip(terms, weights), 1, {prefix_length})) AS (place, entry)"
    term_window = Window.partitionBy("id").orderBy(desc("tail"))
    preceding_mass = F.sum("square").over(
        term_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return stage(
        texts.selectExpr("id", "mass", "norm", "size(terms) AS length", entries)
        .selectExpr(
            *("id", "mass", "norm", "entry.terms AS term"),
            *("entry.weights * entry.weights AS square", "length - place AS tail"),
        )
        .join(queries, "id", "left_semi")
        .withColumn(
            "rest", sqrt(col("mass") - zeroifnull(preceding_mass)) / col("norm")
        )
        .select(
            "id",
            "term",
            "tail",
            "rest",
            (col("rest") ** 2 >= min_cosine).alias("strong"),
        )
    )


def _with_blocking_keys(prefixes: DataFrame) -> DataFrame:
    """Keep the prefix terms that are strong in any text, and add their blocking key (``circle``).

    The key combines two MinHashes of the term's text ids, so terms in the prefixes of nearly the
    same texts, such as boilerplate, usually share a block. Only a text with a hot prefix term gets
    a block count (``circles``), and its first prefix term is flagged for the ``general`` block.
    """
    term_stats = prefixes.groupBy("term").agg(
        count_if("strong").alias("hosts"),
        expr("min(xxhash64(1, id)) ^ min(xxhash64(2, id)) AS circle"),
    )
    text_window = Window.partitionBy("id")
    has_hot_term = F.max("hot").over(text_window)
    return (
        join_aggregate(prefixes, term_stats.filter("hosts > 0"), "term")
        .withColumn("hot", col("hosts") > HOT_TEXTS)
        .withColumn("number", dense_rank().over(text_window.orderBy("circle")))
        .select(
            *(*prefixes.columns, "hot", "circle"),
            when(has_hot_term, F.max("number").over(text_window)).alias("circles"),
            (has_hot_term & (col("tail") == F.max("tail").over(text_window))).alias(
                "general"
            ),
        )
    )


def _pairs_by_lead(prefixes: DataFrame, min_cosine: float) -> DataFrame:
    """Return the pairs that pass the suffix norm bound, except those compared in a block."""
    prefixes = prefixes.filter("NOT hot")
    strong_terms = prefixes.filter("strong").selectExpr(
        "term", "struct(id, rest, is_long) AS other"
    )
    return (
        prefixes.join(strong_terms, "term")
        .filter(expr("rest * other.rest") >= min_cosine)
        .filter("id != other.id")
        .filter(
            "is_long IS NULL OR other.is_long IS NULL OR NOT (is_long OR other.is_long)"
        )
        .selectExpr("least(id, other.id) AS id", "greatest(id, other.id) AS other_id")
        .distinct()
    )


def _direct_products(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute each pair's exact dot product and cosine, in time linear in its number of terms."""
    weight_maps = (
        "map_from_arrays(a.terms, a.weights), map_from_arrays(b.terms, b.weights)"
    )
    term_products = (
        f"map_values(map_zip_with({weight_maps}, (term, x, y) -> nvl(x * y, 0D)))"
    )
    # Joins on the texts can reuse one shuffle exchange as long as none of their columns is renamed.
    return (
        pairs.join(texts.alias("a"), "id")
        .join(texts.alias("b"), expr("other_id = b.id"))
        .withColumn(
            "product",
            evaluate_once(
                expr(f"aggregate({term_products}, 0D, (sum, part) -> sum + part)")
            ),
        )
        .selectExpr(
            "a.profile",
            "b.profile AS other",
            "product",
            "product / (a.norm * b.norm) AS cosine",
        )
    )


def _pairs_by_block(
    prefixes: DataFrame, texts: DataFrame, min_cosine: float, count: int
) -> DataFrame:
    """Return each text's top ``count`` neighbours from every tile of its blocks."""
    suffixes = (
        f"slice({name}, -tail, tail) AS {name}" for name in ("terms", "weights")
    )
    return (
        _assign_tiles(_block_members(prefixes))
        .join(texts, "id")
        .selectExpr(
            *_TILE_KEY, "hosting", "host", "id", "profile", "norm", "rest", *suffixes
        )
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: find_top_neighbours(tile, min_cosine, count, BLOCK_TEXTS),
            _PRODUCTS_SCHEMA,
        )
    )


def _block_members(prefixes: DataFrame) -> DataFrame:
    """Return each block's texts with their longest suffix. The general block has a null key."""
    regular_members = (
        prefixes.filter("hot AND NOT is_long")
        .groupBy("id", "circle")
        .agg(
            *(F.max(name).alias(name) for name in ("tail", "rest")),
            F.max("strong").alias("host"),
        )
    )
    general_members = prefixes.filter("general").selectExpr(
        "id", "tail", "rest", "is_long AS host"
    )
    return stage(regular_members.unionByName(general_members, allowMissingColumns=True))


def _stripe_count(condition: str = "true") -> Column:
    """Return the number of stripes needed for the suffixes that match ``condition``."""
    total_size = f"zeroifnull(sum(if({condition}, tail + {_TEXT_WORDS}, 0)))"
    return expr(f"ceil({total_size} / {STRIPE_WORDS})")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each block's members into tiles, one per pair of probe stripe and member stripe."""
    stripe_counts = _stripe_count("host").alias("hosts"), _stripe_count().alias(
        "guests"
    )
    block_sizes = members.groupBy("circle").agg(*stripe_counts).filter("hosts > 0")
    return (
        join_aggregate(members, block_sizes, "circle")
        .selectExpr(
            "*", "explode(if(host, array(true, false), array(false))) AS hosting"
        )
        .selectExpr("*", "explode(sequence(0, if(hosting, guests, hosts) - 1)) AS met")
        .withColumn("host_stripe", expr("if(hosting, pmod(xxhash64(id), hosts), met)"))
        .withColumn(
            "guest_stripe", expr("if(hosting, met, pmod(xxhash64(id), guests))")
        )
    )


def _products(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the maximum product, which is exact for the top neighbours."""
    return pairs.groupBy("profile", "other").agg(F.max("product").alias("product"))
