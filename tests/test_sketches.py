"""Test sketch error bounds on inputs large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from gameshelf.operators import detail_log, summaries
from gameshelf.sources.tables import read_table
from tests.helpers import (
    make_detail_response,
    make_game,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def responses():
    rng = random.Random(8)

    def sample_game_id():
        return rng.choice([2**62, int(rng.paretovariate(0.5)), rng.randrange(2**40)])

    return [
        make_detail_response(1, sample_game_id(), None, when=rng.randrange(400_000))
        for _ in range(150_000)
    ]


@pytest.fixture(scope="module")
def log(spark, responses, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("log"), detail_responses=responses)
    return read_table(spark, data_dir, "detail_responses").repartition(3)


def test_distinct_game_counts_are_within_error_bounds(log, responses):
    ids_by_day = defaultdict(list)
    for response in responses:
        ids_by_day[response["fetched_at"].date()].append(response["request_id"])
    estimates = collect_sorted_rows(detail_log.distinct_games_by_day(log))
    seen_ids = set()
    assert [day for day, *_ in estimates] == sorted(ids_by_day)
    for day, response_count, daily_distinct, cumulative_distinct in estimates:
        seen_ids.update(ids_by_day[day])
        assert response_count == len(ids_by_day[day])
        assert daily_distinct == pytest.approx(len(set(ids_by_day[day])), rel=0.05)
        assert cumulative_distinct == pytest.approx(len(seen_ids), rel=0.05)


def test_most_fetched_counts_are_within_error_bounds(log, responses):
    counts = Counter(response["request_id"] for response in responses)
    total = len(responses)
    estimates = dict(collect_sorted_rows(detail_log.most_fetched_games(log)))
    assert {
        key for key, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.0005 * total
        assert abs(estimate - counts[key]) <= 0.0005 * total


def test_playtime_quantiles_are_within_error_bounds(spark, tmp_path):
    rng = random.Random(9)
    playtimes = {
        "many": sorted(int(rng.lognormvariate(9, 2)) + 1 for _ in range(60_000)),
        "huge": [2**63 - 3, 2**63 - 2],
        "one": [7],
    }
    rows = [
        (genre, hours)
        for genre, values in playtimes.items()
        for hours in [*values, 0, -1, None]
    ]
    games = [
        make_game(n, genres=f"{g}, , {g}", playtime=hours)
        for n, (g, hours) in enumerate(rows)
    ]
    games_df = read_table(
        spark, write_tables(tmp_path, games=games), "games"
    ).repartition(5)

    estimates = collect_sorted_rows(summaries.playtime_quantiles(games_df))
    assert [genre for genre, *_ in estimates] == sorted(playtimes)
    for genre, count, *quantiles in estimates:
        values = playtimes[genre]
        assert count == len(values)
        for rank, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (rank + 0.005) * count + 1
            assert bisect_right(values, value) >= (rank - 0.005) * count - 1


def test_empty_input_returns_no_estimates(spark, empty_dir):
    responses_df = read_table(spark, empty_dir, "detail_responses")
    assert collect_sorted_rows(detail_log.most_fetched_games(responses_df)) == []
    assert collect_sorted_rows(detail_log.distinct_games_by_day(responses_df)) == []
    assert (
        collect_sorted_rows(
            summaries.playtime_quantiles(read_table(spark, empty_dir, "games"))
        )
        == []
    )
