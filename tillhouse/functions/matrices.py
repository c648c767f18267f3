"""Executor-side conversions between Arrow columns of equal-length arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow list column to a writable matrix with one row per array."""
    arrays = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return arrays.flatten().to_numpy().astype(dtype).reshape(len(arrays), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)
