"""Reading embedding columns into arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, all components present and finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & ~bad & F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors, which have one length, as rows in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` of the rows (vec_id, embedding), chosen by a hash of the id, as unit vectors of the commonest length."""
    found = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow()
    column = found.column("embedding").combine_chunks()
    if not len(column):
        return np.zeros((0, 1))
    length = np.diff(column.offsets.to_numpy())
    common = np.bincount(length).argmax()
    return unit(matrix(column.filter(pa.array(length == common))))
