"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, V has as many eigenvalues above a shift as the factorisation
V - shift = L D Lᵀ has positive pivots. Bisection on that count isolates each target eigenvalue in
an interval, where Rayleigh quotient iteration converges cubically. Two more counts then verify
that the result is the k-th eigenvalue (Parlett, "The Symmetric Eigenvalue Problem", 1980).

V is first reduced to tridiagonal form by an orthogonal transformation. This preserves the inertia
and makes each factorisation both stable without pivoting and linear in the dimension.
"""

from math import copysign, sqrt
from typing import NamedTuple

import numpy as np

# Eigenvalues below this fraction of the largest are indistinguishable from rounding noise.
NOISE_FLOOR = 1e-11

_EPSILON = float(np.finfo(float).eps)
_MAX_ITERATIONS = 100


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its diagonal and off-diagonal entries."""

    diagonal: list[float]
    beside: list[float]

    def count_above(self, shift: float) -> int:
        """Count eigenvalues above ``shift`` as the positive pivots of the shifted L D Lᵀ."""
        count, pivot = 0, 1.0
        for entry, off_diagonal in zip(self.diagonal, [0.0, *self.beside]):
            pivot = entry - shift - off_diagonal * off_diagonal / pivot
            if abs(pivot) < _EPSILON**2:
                pivot = -(_EPSILON**2)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = vector * self.diagonal
        product[1:] += vector[:-1] * self.beside
        product[:-1] += vector[1:] * self.beside
        return product

    def solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting. The matrix may be nearly singular."""
        shifted = [entry - shift for entry in self.diagonal]
        rows = zip([0.0, *self.beside], shifted, [*self.beside, 0.0], vector.tolist())
        _, pivot, superdiag, rhs = next(rows)
        upper = [(pivot, superdiag, 0.0, rhs)]
        for row in rows:
            if abs(row[0]) > abs(upper[-1][0]):
                row, upper[-1] = upper[-1], row
            factor = row[0] and row[0] / upper[-1][0]
            _, pivot, superdiag, rhs = (
                entry - factor * pivot_entry
                for entry, pivot_entry in zip(row, upper[-1])
            )
            upper.append((pivot, superdiag, 0.0, rhs))
        reversed_solution = [0.0, 0.0]
        for pivot, superdiag, second_superdiag, rhs in reversed(upper):
            numerator = (
                rhs
                - superdiag * reversed_solution[-1]
                - second_superdiag * reversed_solution[-2]
            )
            reversed_solution.append(
                numerator / (pivot if abs(pivot) > _EPSILON else _EPSILON)
            )
        return np.array(reversed_solution[:1:-1])


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues, descending, and their unit eigenvectors as columns.

    Zero and noise-level eigenvalues are omitted. Repeated eigenvalues get orthogonal vectors. The
    largest-magnitude entry of each vector is positive.
    """
    size = len(covariance)
    if not covariance.any():
        return np.zeros(0), np.zeros((size, 0))
    matrix, scale, reflectors = tridiagonalise(covariance)
    values, vectors = [], np.zeros((size, 0))
    for _ in range(min(count, matrix.count_above(NOISE_FLOOR))):
        value, vector = _next_eigenpair(matrix, vectors)
        values.append(min([value, *values[-1:]]))
        vectors = np.column_stack((vectors, vector))
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0)[None], axis=0
    )
    return scale * np.array(values), vectors * np.sign(largest_entries)


def tridiagonalise(
    symmetric: np.ndarray,
) -> tuple[Tridiagonal, float, list[np.ndarray]]:
    """Return the tridiagonal form divided by a norm bound, that bound, and the Householder vectors."""
    scale = np.abs(symmetric).max()
    work, reflectors = symmetric / scale, []
    for column in range(len(work) - 2):
        reflector = work[column + 1 :, column].copy()
        submatrix = work[column + 1 :, column + 1 :]
        if (norm := np.linalg.norm(reflector)) < _EPSILON**2:
            continue
        work[column + 1, column] = -copysign(norm, reflector[0])
        reflector[0] -= work[column + 1, column]
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update = np.outer(reflector, 2 * (product - (reflector @ product) * reflector))
        submatrix -= update + update.T
        reflectors.append(reflector)
    diagonal = np.diagonal(work)
    off_diagonal = np.diagonal(work, -1)
    norm_bound = np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)
    matrix = Tridiagonal(
        (diagonal / norm_bound).tolist(), (off_diagonal / norm_bound).tolist()
    )
    return matrix, float(scale * norm_bound), reflectors


def _next_eigenpair(
    matrix: Tridiagonal, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the next largest eigenpair, given the eigenvectors computed so far."""
    size = len(prev_vectors)
    k = prev_vectors.shape[1] + 1
    tolerance = 8 * _EPSILON * sqrt(size * k)
    low, high = _isolate_eigenvalue(matrix, k, tolerance)
    rng = np.random.default_rng(k)
    vector, shift, converged = rng.standard_normal(size), (low + high) / 2, False
    for _ in range(_MAX_ITERATIONS):
        # Offset the shift: among repeated eigenvalues, it could reproduce an earlier eigenvector.
        vector = matrix.solve(shift + tolerance, vector)
        for _ in range(2):
            vector -= prev_vectors @ (prev_vectors.T @ vector)
        vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        shift = float(vector @ product)
        n_above, n_at_or_above = (
            matrix.count_above(shift + sign * tolerance) for sign in (1, -1)
        )
        if (
            np.linalg.norm(product - shift * vector) <= tolerance
            and n_above < k <= n_at_or_above
        ):
            # One extra iteration refines the vector from the tolerance to machine precision.
            if converged:
                return shift, vector
            converged = True
            continue
        low, high = _bisect_interval(matrix, k, low, high)
        if high - low < tolerance / 16:
            # In a tight cluster, rounding errors from the earlier vectors accumulate.
            tolerance *= 1.25
        if not low - tolerance <= shift <= high + tolerance:
            # Restart: the Rayleigh quotient is converging to a different eigenvalue.
            vector, shift = rng.standard_normal(size), (low + high) / 2
    raise ArithmeticError(f"eigenvalue {k} could not be certified")


def _isolate_eigenvalue(
    matrix: Tridiagonal, k: int, tolerance: float
) -> tuple[float, float]:
    """Bracket the ``k``-th largest eigenvalue, excluding any that are over ``tolerance`` away."""
    low, high = 0.0, 1 + tolerance
    while (
        matrix.count_above(low) - matrix.count_above(high) > 1
        and high - low > tolerance
    ):
        low, high = _bisect_interval(matrix, k, low, high)
    return low, high


def _bisect_interval(
    matrix: Tridiagonal, k: int, low: float, high: float
) -> tuple[float, float]:
    middle = (low + high) / 2
    return (middle, high) if matrix.count_above(middle) >= k else (low, middle)
