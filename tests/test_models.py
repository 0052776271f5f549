"""Tests for model performance against baselines on held-out games, and for clustering quality."""

import math
from collections import Counter

import numpy as np
import pytest

from gameshelf.plans.recommending import models
from tests.helpers import (
    make_game,
    read_rows,
    collect_sorted_rows,
    read_table_output,
    write_tables,
)


def _rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_score_model_beats_training_mean_baseline(spark, sample_dir, out_dir):
    rows = collect_sorted_rows(models.predict_metacritic(spark, sample_dir, out_dir))
    train_mean = np.mean([score for _, subset, score, _ in rows if subset == "train"])
    test_rows = [
        (score, predicted) for _, subset, score, predicted in rows if subset == "test"
    ]
    model_rmse = _rmse([score - predicted for score, predicted in test_rows])
    baseline_rmse = _rmse([score - train_mean for score, _ in test_rows])
    assert len(test_rows) >= 100 and model_rmse <= 0.9 * baseline_rmse
    reported = read_table_output(
        f"{out_dir}/evaluation", "model_rmse", "train_mean_rmse"
    )
    assert reported == [pytest.approx((model_rmse, baseline_rmse))]


def test_held_out_scores_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    games = read_rows(sample_dir, "games")
    altered_games = [
        row | {"metacritic": 1} if row["id"] % 5 == 0 else row for row in games
    ]
    before_df = models.predict_metacritic(spark, sample_dir)
    after_df = models.predict_metacritic(
        spark, write_tables(tmp_path, games=altered_games)
    )
    assert collect_sorted_rows(before_df, "id", "predicted") == collect_sorted_rows(
        after_df, "id", "predicted"
    )


def test_predicts_score_for_every_edge_case_game(spark, awkward_dir):
    rows = collect_sorted_rows(models.predict_metacritic(spark, awkward_dir))
    assert len(rows) == len(read_rows(awkward_dir, "games"))
    assert all(0 <= predicted <= 100 for *_, predicted in rows)
    scored = [(game_id, subset) for game_id, subset, *_ in rows if subset != "unscored"]
    assert scored == [(20, "test"), (21, "train"), (22, "train")]


def test_genre_model_beats_majority_class_baseline(spark, sample_dir, out_dir):
    genres_by_id = {
        row["id"]: set((row["genres"] or "").split(", ")) - {""}
        for row in read_rows(sample_dir, "games")
    }
    rows = collect_sorted_rows(
        models.predict_missing_genres(spark, sample_dir, out_dir)
    )
    train_genre_counts = Counter(
        genre
        for game_id, subset, _ in rows
        if subset == "train"
        for genre in genres_by_id[game_id]
    )
    test_rows = [
        (genres_by_id[game_id], predicted)
        for game_id, subset, predicted in rows
        if subset == "test"
    ]
    model_hit_rate = np.mean([predicted in genres for genres, predicted in test_rows])
    baseline_hit_rate = np.mean(
        [train_genre_counts.most_common()[0][0] in genres for genres, _ in test_rows]
    )
    assert len(test_rows) >= 100 and model_hit_rate >= baseline_hit_rate + 0.15
    assert {predicted for *_, predicted in rows} <= train_genre_counts.keys()
    reported = read_table_output(
        f"{out_dir}/evaluation", "model_hit_rate", "commonest_genre_hit_rate"
    )
    assert reported == [pytest.approx((model_hit_rate, baseline_hit_rate))]


@pytest.mark.parametrize(
    ("teacher", "subset", "score", "genre"),
    [(1, "train", 70.0, "A"), (-5, "test", None, None)],
)
def test_models_handle_single_row_or_empty_training_set(
    spark, tmp_path, teacher, subset, score, genre
):
    games = [
        make_game(teacher, metacritic=70, genres="A", description="a"),
        make_game(2, description="7"),
    ]
    data_dir = write_tables(tmp_path, games=[*games, make_game(3, genres="B")])
    assert (
        collect_sorted_rows(models.predict_metacritic(spark, data_dir), "predicted")
        == [(score,)] * 3
    )
    assert collect_sorted_rows(models.predict_missing_genres(spark, data_dir)) == [
        (teacher, subset, genre),
        (2, "unlabelled", genre),
    ]


def _standardize_features(games):
    def get_column(name):
        return np.array([row[name] for row in games], dtype=float)

    rating = get_column("rating")
    score = get_column("metacritic")
    hours = get_column("playtime")
    features = np.column_stack(
        [
            np.where((rating > 0) & (rating <= 5), rating, np.nan),
            np.where((score >= 0) & (score <= 100), score, np.nan),
            np.log(np.where(hours > 0, hours, np.nan)),
        ]
    )
    return np.nan_to_num(
        (features - np.nanmean(features, axis=0)) / np.nanstd(features, axis=0)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_clusters(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    points = _standardize_features(
        sorted(read_rows(data_dir, "games"), key=lambda row: row["id"])
    )
    rows = collect_sorted_rows(models.game_segments(spark, data_dir, out_dir))
    _, segments, distances = map(np.array, zip(*rows))
    centroids = {
        segment: points[segments == segment].mean(axis=0) for segment in set(segments)
    }
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        0,
    )

    assert centroids.keys() <= set(range(8))
    assert np.allclose(
        distances, np.linalg.norm(points - [centroids[s] for s in segments], axis=1)
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    assert np.sum(distances**2) <= 0.5 * np.sum((points - points.mean(axis=0)) ** 2)
    assert dict(read_table_output(f"{out_dir}/centres", "segment", "games")) == Counter(
        segments
    )


@pytest.mark.parametrize("count", [0, 3])
def test_identical_games_form_one_segment(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path, games=[make_game(n, rating=4.43) for n in range(count)]
    )
    assert collect_sorted_rows(models.game_segments(spark, data_dir)) == [
        (n, 0, 0.0) for n in range(count)
    ]


def test_genre_model_handles_high_cardinality_labels(spark, tmp_path, out_dir):
    def encode_as_word(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    genres = [n // 3 % 1_001 if n % 3 else 0 for n in range(9_000)]
    games = [
        make_game(
            n,
            genres=f"g{genre}",
            description=f"a game of {encode_as_word(genre)}x and {encode_as_word(n % 97)}y",
        )
        for n, genre in enumerate(genres)
    ]
    models.predict_missing_genres(spark, write_tables(tmp_path, games=games), out_dir)
    ((model_hit_rate, baseline_hit_rate),) = read_table_output(
        f"{out_dir}/evaluation", "model_hit_rate", "commonest_genre_hit_rate"
    )
    assert model_hit_rate > 0.9 and baseline_hit_rate < 0.4
