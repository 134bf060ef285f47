"""Validate embedding columns and convert them to NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    # Spark sorts NaN above infinity.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``dim`` (by default the maximum length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    dim = int(lengths.max(initial=0)) if dim is None else dim
    if (lengths == dim).all():
        return components.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), dim), components.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = components
    return matrix
