"""Conversions between Arrow and NumPy numeric arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_float_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a float64 array."""
    return np.asarray(column.to_numpy(zero_copy_only=False), np.float64)


def to_padded_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists to a matrix, left-padded with NaN."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), width), np.nan)
    matrix[np.arange(width) >= width - lengths[:, None]] = to_float_array(
        lists.flatten()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
