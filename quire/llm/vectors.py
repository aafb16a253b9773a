"""Embedding columns: which vectors can be compared, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.llm.arrays import ragged


def finite(vector: Column) -> Column:
    """True for a vector that is not null and whose components are all finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def comparable(vector: Column) -> Column:
    """True for a vector that has a direction: finite and not all zero."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix of doubles."""
    flat, offsets = ragged(vectors)
    return flat.astype(np.float64).reshape(len(offsets) - 1, -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
