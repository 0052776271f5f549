"""Tests for embedding whitening, using a dense eigensolver as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gameshelf.llm import jobs
from gameshelf.llm.spectrum import Tridiagonal, leading_eigenpairs, tridiagonalise
from gameshelf.llm.whitening import fit_whitening, identity_error, whiten
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import read_sample_rows


def make_matrix_with_spectrum(eigenvalues, seed):
    """Return a symmetric matrix with the given eigenvalues, diagonal if the seed is 0."""
    size = len(eigenvalues)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    return (
        (basis * eigenvalues) @ basis.T if seed else np.diag(eigenvalues).astype(float)
    )


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def test_positive_pivots_count_the_eigenvalues_above_a_shift():
    eigenvalues = np.arange(-3.0, 9)
    matrix, scale, _ = tridiagonalise(make_matrix_with_spectrum(eigenvalues, 1))
    for shift in eigenvalues + 0.5:
        assert matrix.count_above(shift / scale) == (eigenvalues > shift).sum()


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1e-7, 1, 1 + 1e-14, 1 + 1e-9, 2, 3, 1e3]), min_size=1),
    st.integers(0, 9),
    st.sampled_from([1e-150, 1, 1e150]),
)
def test_eigenpairs_are_correct_for_repeated_clustered_and_zero_eigenvalues(
    eigenvalues, seed, scale
):
    matrix = make_matrix_with_spectrum(eigenvalues, seed)
    actual, eigenvectors = leading_eigenpairs(matrix * scale, 8)
    actual = actual / scale
    expected = sorted(filter(None, eigenvalues), reverse=True)[:8]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-13 * max(eigenvalues))
    np.testing.assert_allclose(
        matrix @ eigenvectors,
        eigenvectors * actual,
        rtol=0,
        atol=1e-13 * max(eigenvalues),
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(expected)), atol=1e-13
    )


def test_eigensolver_converges_in_few_iterations(monkeypatch):
    original_solve, shifts = Tridiagonal.solve, []
    monkeypatch.setattr(
        Tridiagonal,
        "solve",
        lambda *args: shifts.append(args[1]) or original_solve(*args),
    )
    leading_eigenpairs(
        make_matrix_with_spectrum(np.random.default_rng(3).uniform(1, 2, 200), 3), 8
    )
    assert len(shifts) <= 8 * 7


def test_sample_matches_dense_eigensolver(spark, sample_dir):
    embeddings = sorted(
        (r["vec_id"], r["embedding"])
        for r in read_sample_rows(sample_dir, "embeddings")
    )
    x = (
        np.floor(1024 * np.array([vector for _, vector in embeddings])).astype(np.int64)
        + 100_000
    )
    n, centred = len(x), x - x.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = centred @ eigenvectors[:, :8] / np.sqrt(eigenvalues[:8])
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)

    rows = collect_sorted_rows(jobs.whiten_embeddings(spark, sample_dir))
    assert [row[:4] for row in rows] == [
        (vec_id, component, n, deviation)
        for (vec_id, _), deviation in zip(embeddings, deviations)
        for component in range(1, 9)
    ]
    whitened, explained_variance_ratios, errors = np.array(
        [row[4:] for row in rows]
    ).T.reshape(3, n, 8)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        explained_variance_ratios[0], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-12
    )
    assert errors.min() == errors.max() < 1e-12


def test_whitening_handles_large_mean_and_invalid_vectors(spark):
    valid_vectors = (
        np.random.default_rng(1).standard_normal((200, 3)) * [3, 2, 1] + 1e9
    ).tolist()
    valid_vectors += [valid_vectors[0]] * 100
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [nan, 1.0, 2.0],
        [1.0, -infinity, 2.0],
        [0.0] * 9_999,
    ]
    embeddings_df = make_embeddings_df(
        spark, valid_vectors + invalid_vectors
    ).selectExpr("*", "1 AS whitened", "2 AS vector")
    model = fit_whitening(embeddings_df, 8)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(valid_vectors, rowvar=False, bias=True))[::-1],
    )
    result = [
        row[1]
        for row in collect_sorted_rows(
            whiten(embeddings_df, model), "vec_id", "whitened"
        )
    ]
    assert result[300:] == [None] * len(invalid_vectors)
    np.testing.assert_allclose(
        np.cov(result[:300], rowvar=False, bias=True), np.eye(3), atol=1e-9
    )
    assert identity_error(whiten(embeddings_df, model), model) < 1e-9


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], []),
        ([[1.0, 2.0]] * 3, []),
        (
            [[0.0, 5.0], [2.0, 5.0]],
            [(0, 1, 2, 2048**2, -1.0, 1.0), (1, 1, 2, 2048**2, 1.0, 1.0)],
        ),
        (
            [[0.0], [2.0**40], [1e30]],
            [(0, 1, 2, None, -1.0, 1.0), (1, 1, 2, None, 1.0, 1.0)],
        ),
    ],
)
def test_only_components_with_nonzero_variance_produce_rows(
    spark, tmp_path, vectors, expected
):
    make_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        collect_sorted_rows(
            jobs.whiten_embeddings(spark, str(tmp_path)).drop("identity_error")
        )
        == expected
    )


def test_new_vectors_are_whitened_with_the_saved_model(spark, tmp_path, out_dir):
    def project(dataset_name, vectors):
        make_embeddings_df(spark, vectors).write.parquet(
            f"{tmp_path}/{dataset_name}/embeddings.parquet"
        )
        rows = collect_sorted_rows(
            jobs.project_embeddings(spark, f"{tmp_path}/{dataset_name}", out_dir, 2)
        )
        return [whitened for _, whitened in rows]

    vectors = np.random.default_rng(2).standard_normal((50, 3)).tolist()
    assert project("unsound", [None]) == [None]
    corpus_projections = project("corpus", vectors)
    np.testing.assert_allclose(
        np.cov(corpus_projections, rowvar=False, bias=True), np.eye(2), atol=1e-12
    )
    query_projection, *invalid_projections = project(
        "queries", [vectors[7], [1.0], None]
    )
    assert query_projection == pytest.approx(
        corpus_projections[7], abs=1e-14
    ) and invalid_projections == [None, None]
