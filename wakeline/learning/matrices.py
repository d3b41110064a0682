"""Conversions between Arrow columns of equal-length arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def as_matrix(arrays: pa.ListArray, dtype: type = np.float32) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Null elements become NaN."""
    flat_values = arrays.flatten().to_numpy(zero_copy_only=False)
    return flat_values.astype(dtype, copy=False).reshape(len(arrays), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
