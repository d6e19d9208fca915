"""Conversions between Arrow vector columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array with the same element type."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]
