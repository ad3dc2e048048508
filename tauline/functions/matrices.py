"""Helpers for small symmetric matrices, stored in array columns as packed lower triangles in row-major order."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is collinear with earlier terms if they leave less than this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-8


def packed_size(n_terms: int) -> int:
    """Return the number of elements in a packed matrix."""
    return n_terms * (n_terms + 1) // 2


def pack(matrix: np.ndarray) -> np.ndarray:
    """Flatten the lower triangle of a symmetric matrix."""
    return matrix[np.tri(len(matrix), dtype=bool)]


def unpack(packed: Sequence[float]) -> np.ndarray:
    """Rebuild a symmetric matrix from its packed lower triangle."""
    n_terms = math.isqrt(2 * len(packed))
    lower = np.zeros((n_terms, n_terms))
    lower[np.tri(n_terms, dtype=bool)] = packed
    return lower + np.tril(lower, -1).T


def entry(packed_col: str, i: str, j: str) -> Column:
    """Return the element at zero-based index (i, j) of a packed matrix. All arguments are column names."""
    return F.expr(
        f"get({packed_col}, shiftright(greatest({i}, {j}) * (greatest({i}, {j}) + 1), 1) + least({i}, {j}))"
    )


def scale_to_unit_diagonal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix with each term scaled to unit norm, and the norms used. Zero terms stay zero."""
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    return gram / np.outer(norms, norms), norms


def unexplained_fractions(gram: np.ndarray) -> np.ndarray:
    """Return the fraction of each term's sum of squares not explained by earlier terms, or 0 if it is collinear."""
    residual_gram, _ = scale_to_unit_diagonal(gram)
    fractions = np.zeros(len(gram))
    for term in range(len(gram)):
        if residual_gram[term, term] >= COLLINEARITY_TOLERANCE:
            fractions[term] = residual_gram[term, term]
            column = residual_gram[term:, term]
            residual_gram[term:, term:] -= np.outer(column, column) / fractions[term]
    return np.minimum(fractions, 1)


def inverse(
    gram: np.ndarray, free_indices: Sequence[int] | None = None
) -> np.ndarray | None:
    """Invert the submatrix at ``free_indices`` (default: all), with zeros elsewhere. Return None if it is singular."""
    block = np.ix_(*[range(len(gram)) if free_indices is None else free_indices] * 2)
    if not unexplained_fractions(gram[block]).all():
        return None
    scaled, norms = scale_to_unit_diagonal(gram[block])
    inverted = np.zeros_like(gram)
    inverted[block] = np.linalg.inv(scaled) / np.outer(norms, norms)
    return inverted
