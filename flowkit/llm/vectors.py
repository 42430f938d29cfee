"""Helpers for tables of vectors: validity, Arrow lists as matrices, pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def matrix(lists: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def pick_pivots(rows: DataFrame, key: str, vector: str, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``count`` rows at most, chosen by a hash of the id."""
    found = rows.orderBy(F.xxhash64(key), key).limit(count).select(key, vector).collect()
    length = len(found[0][1]) if found else 0
    return np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found], float).reshape(len(found), length)
