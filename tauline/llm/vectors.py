"""Helpers for reading embedding tables and generating the random rotations used by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, and that all its components are finite. Never returns null."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & all_finite & F.exists(vector, lambda x: x != 0)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows. Each row is first scaled exactly by a power of two so squaring cannot overflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def random_rotation(
    dimension: int, padded_dimension: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a uniformly random ``dimension`` by ``padded_dimension`` matrix preserving norms and inner products."""
    q, r = np.linalg.qr(rng.standard_normal((padded_dimension, dimension)))
    return (q * np.sign(np.diag(r))).T
