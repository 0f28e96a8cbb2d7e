"""NumPy views of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def by_length(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and values (double) of the usable vectors, one matrix per vector length.

    Null and empty vectors and those that hold null or non-finite values are left out.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    starts = np.cumsum(lengths) - lengths
    found = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(1)
        found.append((rows[usable], matrix[usable]))
    return found
