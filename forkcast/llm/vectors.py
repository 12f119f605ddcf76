"""Vectors of Arrow batches as NumPy matrices, and which vectors count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as rows of ``width`` components (default: the longest);
    missing ones are 0, so vectors of unlike length compare by what they have."""
    sizes = np.asarray(column.value_lengths())
    flat = np.asarray(column.flatten())
    width = max(int(sizes.max()) if len(sizes) else 0, width or 0)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out
