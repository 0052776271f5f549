"""Nearest games, against comparing all pairs."""

import math
import random
from collections import Counter
from functools import cache, partial
from itertools import groupby, product
from operator import methodcaller
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gameshelf.operators import neighbours, text_neighbours
from gameshelf.operators.text_neighbours import nearest_by_description
from gameshelf.plans.recommending.feeds import (
    similar_games_by_description,
    similar_games_by_genre,
)
from gameshelf.scratch import stage
from gameshelf.sources.tables import read_table
from tests.helpers import (
    assert_matches_statement,
    assert_same_rows,
    make_game,
    read_rows,
    collect_sorted_rows,
    write_tables,
)

PLACEHOLDERS = (None, "", "No description available", "Failed to retrieve description")


def _words(text):
    return [
        "".join(run).lower()
        for is_letter, run in groupby(text, str.isalpha)
        if is_letter
    ]


@cache
def _compute_pairwise_cosines(data_dir):
    """The cosine of every pair of games that reaches 0.5."""
    bags = {
        row["id"]: Counter(_words(row["description"]))
        for row in read_rows(data_dir, "games")
        if row["description"] not in PLACEHOLDERS
    }
    holders = Counter(word for bag in bags.values() for word in bag)
    rarity = np.array([math.log(len(bags) / number) for number in holders.values()])
    vectors = (
        np.array([[bag[word] for word in holders] for bag in bags.values()]) * rarity
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cosines = (vectors @ vectors.T).round(12)
    ids = list(bags)
    close = np.argwhere(cosines >= 0.5)
    return {(ids[a], ids[b]): float(cosines[a, b]) for a, b in close if a != b}


def _top_five_neighbours(cosines):
    ranked = sorted(cosines, key=lambda pair: (pair[0], -cosines[pair], pair[1]))
    per_game = (list(pairs) for _, pairs in groupby(ranked, lambda pair: pair[0]))
    return [(*pair, cosines[pair]) for pairs in per_game for pair in pairs[:5]]


def _generate_common_word_pairs(pairs):
    """Texts of 30 words out of only 400, so that no word is rare. Games 2n and 2n + 1 share 18."""
    chance = random.Random(pairs)
    vocabulary = [
        "".join(letters) for letters in product(ascii_lowercase[:20], repeat=2)
    ]
    drawn = (chance.sample(vocabulary, 42) for _ in range(pairs))
    texts = (" ".join(part) for words in drawn for part in (words[:30], words[12:]))
    return [make_game(number, description=text) for number, text in enumerate(texts)]


def _make_vocabulary(prefix, size):
    endings = list(product(ascii_lowercase, repeat=3))[:size]
    return [prefix + "".join(letters) for letters in endings]


def _make_games_with_filler(texts):
    """Games with these made-up words, and four times as many others that make the words rare."""
    descriptions = [" ".join(text) for text in texts] + ["..."] * (4 * len(texts))
    return [
        make_game(number, description=text) for number, text in enumerate(descriptions)
    ]


def _exact_top_five_neighbours(texts):
    """The exact neighbours of ``_among_strangers(texts)``, whose strangers have no words."""
    vocabulary = sorted(set().union(*texts))
    counts = np.array(
        [[bag.get(word, 0) for word in vocabulary] for bag in map(Counter, texts)]
    )
    vectors = counts * np.log(5 * len(texts) / np.count_nonzero(counts, axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors @ vectors.T).round(12)
    np.fill_diagonal(cosines, 0)
    best = np.argsort(-cosines, axis=1, kind="stable")[:, :5].tolist()
    pairs = ((one, other) for one, others in enumerate(best) for other in others)
    return [(*pair, float(cosines[pair])) for pair in pairs if cosines[pair] >= 0.5]


def _generate_near_threshold_texts(size):
    """A blurb puts all texts just under the threshold. Games 2n and 2n + 1 are just over it."""
    chance = random.Random(size)
    blurb = _make_vocabulary("b", 100)
    rest = _make_vocabulary("r", 600)
    drawn = (chance.sample(rest, 20) for _ in range(size // 2))
    return [blurb + part for words in drawn for part in (words[:11], words[9:])]


def test_sample_descriptions_get_their_exact_neighbours(spark, sample_dir):
    found = nearest_by_description(read_table(spark, sample_dir, "games"))
    assert_same_rows(
        collect_sorted_rows(found),
        _top_five_neighbours(_compute_pairwise_cosines(sample_dir)),
    )


def _spy_on_steps(monkeypatch, **measures):
    """A list that gets a measure of the first argument of each named step of the search."""
    figures = []

    def watched(step, measure, rows, *rest):
        rows = stage(rows)
        figures.append(measure(rows))
        return step(rows, *rest)

    for name, measure in measures.items():
        step = partial(watched, getattr(text_neighbours, name), measure)
        monkeypatch.setattr(text_neighbours, name, step)
    return figures


@pytest.mark.parametrize("size", [2_000, 16_000])
def test_partners_are_found_at_any_size_by_verifying_few_pairs(
    spark, tmp_path, monkeypatch, size
):
    count = methodcaller("count")
    verified = _spy_on_steps(monkeypatch, _products=count, _direct_products=count)
    data_dir = write_tables(tmp_path, games=_generate_common_word_pairs(size // 2))
    found = collect_sorted_rows(similar_games_by_description(spark, data_dir))
    assert all(
        other == one ^ 1 and 0.55 < cosine < 0.65 for one, other, cosine in found
    )
    assert len(found) >= 0.97 * size and sum(verified) <= 30 * size


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_under_a_hundredth_of_all_pairs_is_ever_looked_at(
    spark, sample_dir, monkeypatch, scale
):
    def meetings(leads):
        per_word = leads.groupBy("term").agg(
            expr("count(*) * count_if(strong) AS cells")
        )
        return per_word.agg(F.sum("cells")).first()[0]

    def all_cells(postings):
        return postings.select("id").distinct().count() ** 2

    cells = _spy_on_steps(
        monkeypatch, _pairs_by_lead=meetings, _pairs_by_block=all_cells
    )
    games = read_table(spark, str(Path(sample_dir).with_name(scale)), "games")
    assert not nearest_by_description(games).isEmpty()
    assert sum(cells) < games.count() ** 2 / 200


@pytest.mark.parametrize("hot_texts", [0, 2])
def test_what_counts_as_hot_changes_no_neighbour(
    spark, sample_dir, monkeypatch, hot_texts
):
    monkeypatch.setattr(text_neighbours, "HOT_TEXTS", hot_texts)
    monkeypatch.setattr(text_neighbours, "BLOCK_TEXTS", 100)
    found = nearest_by_description(read_table(spark, sample_dir, "games"))
    assert_same_rows(
        collect_sorted_rows(found),
        _top_five_neighbours(_compute_pairwise_cosines(sample_dir)),
    )


@pytest.mark.parametrize(("stripe_words", "few_circles"), [(200, 1_000), (30_000, 0)])
def test_how_circles_are_cut_changes_no_neighbour(
    spark, sample_dir, monkeypatch, stripe_words, few_circles
):
    monkeypatch.setattr(text_neighbours, "HOT_TEXTS", 0)
    monkeypatch.setattr(text_neighbours, "BLOCK_TEXTS", 100)
    monkeypatch.setattr(text_neighbours, "COMMON_WORDS", 1_000)
    monkeypatch.setattr(text_neighbours, "STRIPE_WORDS", stripe_words)
    monkeypatch.setattr(text_neighbours, "FEW_CIRCLES", few_circles)
    found = nearest_by_description(read_table(spark, sample_dir, "games"))
    assert_same_rows(
        collect_sorted_rows(found),
        _top_five_neighbours(_compute_pairwise_cosines(sample_dir)),
    )


def test_ties_across_blocks_and_stripes_go_to_the_smaller_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_neighbours, "BLOCK_TEXTS", 30)
    monkeypatch.setattr(text_neighbours, "STRIPE_WORDS", 80_000)
    blurb = _make_vocabulary("b", 1_100)
    links = _make_vocabulary("l", 200)
    texts = [[*blurb, links[n - 1], links[n]] for n in range(200)]
    data_dir = write_tables(tmp_path, games=_make_games_with_filler(texts))
    found = similar_games_by_description(spark, data_dir)
    assert_same_rows(collect_sorted_rows(found), _exact_top_five_neighbours(texts))


def test_everyday_words_move_data_in_proportion_to_the_catalog(
    spark, tmp_path, monkeypatch
):
    apply_in_arrow = GroupedData.applyInArrow

    def moved(size):
        """The bytes that are shuffled to the comparing tasks, and the rows that are stored."""
        received = spark.sparkContext.accumulator(0)
        stored = []

        def weighing(groups, compare, schema):
            def weighed(rows):
                received.add(rows.nbytes)
                return compare(rows)

            return apply_in_arrow(groups, weighed, schema)

        def counting(rows):
            rows = stage(rows)
            stored.append(rows.count())
            return rows

        monkeypatch.setattr(GroupedData, "applyInArrow", weighing)
        monkeypatch.setattr(text_neighbours, "stage", counting)
        chance = random.Random(size)
        vocabulary = _make_vocabulary("w", 24)
        texts = [chance.sample(vocabulary, 8) for _ in range(size)]
        (tmp_path / str(size)).mkdir()
        data_dir = write_tables(
            tmp_path / str(size), games=_make_games_with_filler(texts)
        )
        found = similar_games_by_description(spark, data_dir)
        assert_same_rows(collect_sorted_rows(found), _exact_top_five_neighbours(texts))
        return np.array([received.value, sum(stored)])

    monkeypatch.setattr(text_neighbours, "BLOCK_TEXTS", 200)
    small, fourfold = moved(750), moved(3_000)
    assert max(fourfold / small) < 5


@pytest.mark.parametrize("size", [200, 1_200])
def test_a_shared_blurb_crowds_out_no_partner(spark, tmp_path, size):
    texts = _generate_near_threshold_texts(size)
    data_dir = write_tables(tmp_path, games=_make_games_with_filler(texts))
    found = similar_games_by_description(spark, data_dir)
    assert_same_rows(collect_sorted_rows(found), _exact_top_five_neighbours(texts))


def test_a_large_family_gets_its_best_partners_not_just_good_ones(spark, tmp_path):
    chance = random.Random(2_000)
    blurb = _make_vocabulary("b", 60)
    rest = _make_vocabulary("r", 300)
    texts = [
        chance.sample(blurb, chance.randint(40, 60))
        + chance.sample(rest, chance.randrange(3))
        for _ in range(2_000)
    ]
    data_dir = write_tables(tmp_path, games=_make_games_with_filler(texts))
    found = similar_games_by_description(spark, data_dir)
    assert_same_rows(collect_sorted_rows(found), _exact_top_five_neighbours(texts))


def test_copies_placeholders_and_weightless_texts(spark, tmp_path):
    texts = ["The red dragon"] * 30 + [
        "THE DRAGON, red!",
        "the red dragon égg",
        "the blue Égg",
    ]
    texts += [
        "the",
        "the",
        "the 7",
        "the lone_word2",
        "the lone word",
        *PLACEHOLDERS * 2,
    ]
    texts += [f"the {'x' * length}" for length in range(1, 200)]
    games = [make_game(-number, description=text) for number, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, games=games)
    found = similar_games_by_description(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(found),
        _top_five_neighbours(_compute_pairwise_cosines(data_dir)),
    )


def test_near_copies_are_ranked_by_their_words_of_their_own(spark, tmp_path):
    chance = random.Random(3)

    def unique_words(count):
        return ["".join(chance.choices("abcdefgh", k=12)) for _ in range(count)]

    template = unique_words(40)
    texts = [
        template[: 35 + 5 * (n % 2)] + unique_words(chance.randrange(4))
        for n in range(60)
    ]
    texts += [unique_words(2) for _ in range(200)]
    games = [make_game(n, description=" ".join(text)) for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, games=games)
    found = similar_games_by_description(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(found),
        _top_five_neighbours(_compute_pairwise_cosines(data_dir)),
    )


def test_no_descriptions_give_no_neighbours(spark, empty_dir):
    assert collect_sorted_rows(similar_games_by_description(spark, empty_dir)) == []


def test_genre_sets_of_any_size_are_matched_exactly(spark, tmp_path):
    chance = random.Random(6)
    games = [
        make_game(
            number,
            genres=", ".join(
                chance.sample("abcdefghijklmn", chance.choice([1, 1, 3, 8, 9, 13]))
            ),
            rating=chance.choice([None, 0.0, 3.0, 4.0, 4.5]),
        )
        for number in range(300)
    ]
    data_dir = write_tables(tmp_path, games=games)
    assert_matches_statement(
        similar_games_by_genre(spark, data_dir), "similar_games_by_genre", data_dir
    )


def _brute_force_neighbours(games):
    sets = [set(row["genres"].split(", ")) for row in games]
    genres = sorted(set().union(*sets))
    has = np.array([[name in names for name in genres] for names in sets], float)
    ratings = np.array([row["rating"] for row in games])
    sizes = has.sum(axis=1)
    for game_id, own in enumerate(has):
        shared = has @ own
        jaccard = shared / (sizes + sizes[game_id] - shared)
        jaccard[game_id] = 0
        close = np.flatnonzero(jaccard >= max(np.partition(jaccard, -5)[-5], 1e-9))
        best = close[np.lexsort((-ratings[close], -jaccard[close]))][:5].tolist()
        yield from (
            (game_id, n + 1, other, float(jaccard[other]))
            for n, other in enumerate(best)
        )


@pytest.mark.parametrize(
    ("size", "genres", "breadths"),
    [(5_000, 15, range(9, 15)), (900, 2_000, [2, 9, 14, 40])],
)
def test_broad_genre_sets_meet_few_others(
    spark, tmp_path, monkeypatch, size, genres, breadths
):
    compared = []
    scored = neighbours._scored
    chance = random.Random(size)

    def watch(pairs):
        compared.append(pairs.filter("profile != offered").count())
        return scored(pairs)

    monkeypatch.setattr(neighbours, "_scored", watch)
    drawn = (chance.sample(range(genres), chance.choice(breadths)) for _ in range(size))
    games = [
        make_game(
            number, genres=", ".join(map(str, names)), rating=chance.choice([3.0, 4.0])
        )
        for number, names in enumerate(drawn)
    ]
    found = similar_games_by_genre(spark, write_tables(tmp_path, games=games))
    assert_same_rows(collect_sorted_rows(found), _brute_force_neighbours(games))
    assert sum(compared) < 0.2 * size**2
