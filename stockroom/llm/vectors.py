"""Vectors in Arrow columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: SQL condition: a vector without null, infinite or undefined components.
FINITE = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row of ``width`` numbers per vector; shorter ones end in zeros."""
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy().astype(np.int64)
    size, start = np.diff(offsets), offsets[:-1] - offsets[0] if len(offsets) else offsets
    if (size == width).all():
        return values.reshape(len(column), width)
    inside = np.arange(width) < size[:, None]
    out = np.zeros((len(column), width), values.dtype)
    out[inside] = values[(start[:, None] + np.arange(width))[inside]]
    return out
