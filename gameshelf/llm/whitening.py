"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

A few directions usually dominate an embedding space, and therefore its distances. Fitting takes two
passes over the vectors: one for the mean and one for the products of the centred values, which
avoids losing precision when the mean is large. Each task shuffles one matrix regardless of its row
count, and the driver collects a single aggregated matrix.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    expr,
)

from gameshelf.llm.arrays import counts_to_bounds, to_numpy
from gameshelf.llm.spectrum import leading_eigenpairs
from gameshelf.shipping import ship_package

# Products of larger values could overflow.
MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on ``count`` vectors, with one variance per column of ``axes``."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ (
            self.axes / np.sqrt(self.variances)
        )

    def to_json(self) -> str:
        """Serialize the model to JSON that ``from_json`` restores losslessly."""
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        params = json.loads(text)
        sums = np.array(params["sums"])
        variances = np.array(params["variances"])
        axes = np.array(params["axes"]).reshape(len(sums), len(variances))
        return cls(params["count"], sums, variances, axes, params["total_variance"])


def fit_whitening(
    df: DataFrame, num_components: int, column: str = "embedding"
) -> Whitening:
    """Fit the leading principal components on all valid vectors in ``column``.

    A vector is valid if its values are finite and non-null and it has the most common nonzero
    length, with ties broken by the longest. Duplicate vectors count each time. The model has fewer
    than ``num_components`` components if the covariance has lower rank, and none for empty input.
    Tasks and the driver hold a few square matrices, which limits input to a few thousand dimensions.
    """
    count, sums = _count_and_sums(
        _select_vectors(df, column).filter(_is_finite(col("vector")))
    )
    if not count:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = _scatter_matrix(_select_vectors(df, column), sums / count) / count
    variances, axes = leading_eigenpairs(covariance, num_components)
    return Whitening(count, sums, variances, axes, float(covariance.trace()))


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add or replace ``whitened``, with one value per component, or null for invalid vectors."""
    ship_package(df.sparkSession)

    @arrow_udf("ARRAY<DOUBLE>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _extract_valid_vectors(vectors, len(model.sums))
        offsets = pa.array(
            counts_to_bounds(is_valid * len(model.variances)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, model.apply(matrix).ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn("whitened", project.asNondeterministic()(column))


def identity_error(whitened_df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute deviation of the whitened training covariance from identity."""
    num_components = len(model.variances)
    if not num_components:
        return 0.0
    covariance = (
        _scatter_matrix(
            _select_vectors(whitened_df, "whitened"), np.zeros(num_components)
        )
        / model.count
    )
    return float(np.abs(covariance - np.eye(num_components)).max())


def _select_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).alias("vector"))


def _is_finite(vector: Column) -> Column:
    """Check that all values are non-null and smaller in magnitude than ``MAX_ABS_VALUE``.

    Spark sorts NaN above all numbers, and ``array_contains`` is null if it finds a null but no match.
    """
    in_range = (array_min(vector) > -MAX_ABS_VALUE) & (
        array_max(vector) < MAX_ABS_VALUE
    )
    return in_range & ~array_contains(vector, MAX_ABS_VALUE)


def _extract_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a float64 matrix with one row per valid vector."""
    is_valid = to_numpy(vectors.value_lengths()) == (dimension or -1)
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(float, copy=False).reshape(is_valid.sum(), dimension)
    is_finite = (np.abs(matrix) < MAX_ABS_VALUE).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]


def _count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and sum of vectors with the most common length. Integer sums are exact."""
    most_common = (
        vectors.selectExpr("size(vector) AS length", "vector")
        .selectExpr("length", "posexplode(vector) AS (place, entry)")
        .groupBy("length", "place")
        .agg(expr("count(*) AS count"), expr("sum(entry) AS total"))
        .groupBy("length", "count")
        .agg(expr("sort_array(collect_list(struct(place, total))).total AS sums"))
        .orderBy(desc("count"), desc("length"))
        .first()
    )
    return (
        (most_common["count"], np.array(most_common["sums"]))
        if most_common
        else (0, np.zeros(0))
    )


def _scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the valid vectors after subtracting ``mean``."""
    ship_package(vectors.sparkSession)
    dimension = len(mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            centred = _extract_valid_vectors(batch["vector"], dimension)[1] - mean
            total += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": flat_indices, "part": total.flat[flat_indices]})

    partial_sums = vectors.mapInArrow(sum_outer_products, "cell BIGINT, part DOUBLE")
    flat_indices, totals = (
        partial_sums.groupBy("cell").agg(F.sum("part")).toArrow().columns
    )
    upper = np.zeros((dimension, dimension))
    upper.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return upper + np.triu(upper, 1).T
