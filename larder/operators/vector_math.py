"""Linear algebra over a column of vectors, one Arrow batch at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.matrices import from_matrix, to_matrix


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def vector_sum(vector_col: Column | str) -> Column:
    """Aggregate vectors into their element-wise sum, using partial aggregation in each task."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector_col)))


def vector_mean(vector_col: Column | str) -> Column:
    """Aggregate vectors into their element-wise mean, using partial aggregation in each task."""
    return vector_to_array(Summarizer.mean(array_to_vector(vector_col)))


def compute_moments(df: DataFrame, vector_col: Column | str, dim: int) -> Moments:
    """Compute the moments in one pass, collecting only a matrix of `dim + 1` rows to the driver."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # With a 1 appended to each vector, the Gram matrix's last row holds the sums and the count.
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack([to_matrix(batch[0]), np.ones(len(batch))])
            gram += augmented.T @ augmented
        if gram[dim, dim]:
            yield pa.record_batch(
                {"row": np.arange(dim + 1), "products": from_matrix(gram)}
            )

    gram_rows = (
        df.select(vector_col)
        .mapInArrow(compute_partial_gram, "row bigint, products array<double>")
        .groupBy("row")
        .agg(vector_sum("products").alias("products"))
        .toArrow()
    )
    if not len(gram_rows):
        return Moments(0, np.zeros(dim), np.zeros((dim, dim)))
    gram = to_matrix(gram_rows.sort_by("row")["products"])
    count = round(gram[dim, dim])
    mean = gram[dim, :dim] / count
    return Moments(count, mean, gram[:dim, :dim] / count - np.outer(mean, mean))


def dot(vector_col: Column | str, weights: np.ndarray) -> Column:
    """Compute the dot product with fixed `weights`. Equal vectors give exactly equal results."""

    @F.arrow_udf("double")
    def inner_product(vectors: pa.Array) -> pa.Array:
        return pa.array((to_matrix(vectors) * weights).sum(axis=1))

    return inner_product(vector_col)


def project(vector_col: Column | str, origin: np.ndarray, basis: np.ndarray) -> Column:
    """Center vectors on `origin` and project them onto the orthonormal `basis`.

    Returns a struct of the `coordinates` and the `residual` norm.
    """

    @F.arrow_udf("coordinates array<double>, residual double")
    def projection(vectors: pa.Array) -> pa.Array:
        centered = to_matrix(vectors) - origin
        coordinates = centered @ basis.T
        residual = np.linalg.norm(centered - coordinates @ basis, axis=1)
        fields = [from_matrix(coordinates), pa.array(residual)]
        return pa.StructArray.from_arrays(fields, ["coordinates", "residual"])

    return projection(vector_col)


def nearest_center(vector_col: Column | str, centers: np.ndarray) -> Column:
    """Return the index of the row of `centers` closest to each vector."""
    half_sq_norms = (centers**2).sum(axis=1) / 2

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(vectors) @ centers.T - half_sq_norms).argmax(axis=1), pa.int32()
        )

    return nearest(vector_col)


def distance_to_center(
    vector_col: Column | str, index_col: Column | str, centers: np.ndarray
) -> Column:
    """Compute each vector's Euclidean distance to the row of `centers` given by `index_col`."""

    @F.arrow_udf("double")
    def distance(vectors: pa.Array, indices: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(to_matrix(vectors) - centers[indices.to_numpy()], axis=1)
        )

    return distance(vector_col, index_col)
