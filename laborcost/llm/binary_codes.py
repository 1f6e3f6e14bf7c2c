"""Binary quantisation of unit vectors, with unbiased inner product estimates and error bounds (Gao and Long 2024).

Each vector is randomly rotated and reduced to its sign bits, which identify the nearest hypercube vertex. The
*correction factor* is the inner product of the vector and that vertex. Dividing the vertex's inner product with a
query by this factor estimates the true inner product, without bias over the random rotation.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=4)
def rotation(dimension: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimension]).normal(size=(dimension, dimension))
    )
    return q * np.sign(np.diag(r))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Rows must be finite and non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(unit_vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantise unit vectors, returning their codes (eight sign bits per byte) and correction factors."""
    rotated = unit_vectors @ rotation(unit_vectors.shape[1], seed)
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(
        unit_vectors.shape[1]
    )


def estimate_inner_products(
    codes: np.ndarray, corrections: np.ndarray, queries: np.ndarray, seed: int
) -> np.ndarray:
    """Estimate the inner product of each encoded vector (rows) with each unit vector in `queries` (columns)."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension) * 2.0 - 1
    corrected = signs / (np.sqrt(dimension) * corrections[:, None])
    return (
        corrected.astype(np.float32)
        @ (queries @ rotation(dimension, seed)).astype(np.float32).T
    )


def compute_error_bounds(
    corrections: np.ndarray, dimension: int, min_cosine: float, deviations: float
) -> np.ndarray:
    """Compute each code's error bound for queries whose true inner product is at least `min_cosine`.

    The error is the product of two sines (of the vector-to-vertex and vector-to-query angles) and one coordinate
    of a random unit vector, divided by the correction factor. The one-sided probability of exceeding the bound is
    below exp(-deviations ** 2 / 2).
    """
    coordinate_bound = min(1.0, deviations / np.sqrt(max(dimension - 1, 1)))
    return (
        np.sqrt(np.maximum(1 - corrections**2, 0) * (1 - min_cosine**2))
        / corrections
        * coordinate_bound
    )
