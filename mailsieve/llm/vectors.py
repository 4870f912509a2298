"""Arrow lists of numbers as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row a list, in double precision; places that a shorter list lacks are zero."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix
