"""Embedding vectors as rows that can be compared: validity, samples and numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame) -> list[DataFrame]:
    """Rows whose ``embedding`` can be compared, in one table for each of its lengths.

    Null vectors, those with only zeros, and those with a null or non-finite component are left out.  Vectors of different
    lengths have nothing to do with each other; a table has few lengths.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    lengths = sorted(row[0] for row in found.select(F.size("embedding")).distinct().collect())
    return [found.where(F.size("embedding") == n) for n in lengths]


def sample(rows: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors chosen by the hash of their id, as unit vectors, to fit an index on."""
    found = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).select("embedding").toPandas()
    return unit(matrix(found["embedding"]))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # squares of tiny or huge values stay finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
