"""Vectors of a DataFrame's array column as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(column: str) -> Column:
    """True for a vector that is not NULL and holds only finite numbers."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def width_of(vectors: DataFrame, column: str) -> int:
    """Common length of all vectors, 0 for an empty table; fails if lengths differ."""
    least, most = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"{column} holds vectors of {least} to {most} numbers")
    return least or 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column, one a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def scaled_floor(values: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * value)`` as integers, which may not exceed ``limit`` either way."""
    out = np.floor(values.astype(np.float64) * scale)
    if out.size and np.abs(out).max() > limit:
        raise ValueError(f"a component exceeds {limit / scale:g}, beyond which sums aren't exact")
    return out.astype(np.int64)
