"""Float vectors as whole numbers, and exact products and distances of those."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Components from here on (after scaling) could overflow 64-bit sums.
TOO_LARGE = float(2**26)


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null where the vector is null, or has a
    component that is null, not finite or too large for exact sums."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # sums of doubles are exact up to here, and much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` from all rows of ``b``."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * products(a, b)
