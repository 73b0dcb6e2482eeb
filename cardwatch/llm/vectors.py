"""Shared helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for a vector that is not null and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones are filled with zeros."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    if (lengths == width).all():
        return np.array(vectors.tolist(), np.float64).reshape(-1, width)
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def hashed_sample(rows: DataFrame, key: str, size: int) -> pd.DataFrame:
    """At most `size` rows, picked by a hash of `key`, so reruns pick the same."""
    return rows.orderBy(F.xxhash64(F.lit(3), key), key).limit(size).toPandas()
