"""Symmetric eigendecomposition, computed in single precision and refined to double with matrix multiplications.

Implements Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition"
(2018), with the handling of clustered eigenvalues from part II (2019). Each iteration roughly doubles
the number of correct digits.
"""

from typing import NamedTuple

import numpy as np
from numpy.linalg import _umath_linalg

_EPSILON = np.finfo(np.float64).eps
# An iteration can only separate eigenvalues whose gap is much larger than its own error.
_CLUSTER_WIDTH = 100


class EigenDecomposition(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and the error before and after each iteration."""

    values: np.ndarray
    vectors: np.ndarray
    errors: list[float]


def compute_eigendecomposition(
    matrix: np.ndarray, max_steps: int = 10
) -> EigenDecomposition:
    """Decompose a finite symmetric matrix to double precision. Each eigenvector's largest-magnitude entry is positive.

    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Raises ``ArithmeticError`` if
    refinement does not converge within ``max_steps``.
    """
    # Scaling by a power of two is exact and keeps any matrix within single-precision range.
    _, exponent = np.frexp(np.abs(matrix).max(initial=0))
    scaled = np.ldexp(matrix, -exponent)
    vectors = compute_float32_eigenvectors(scaled).astype(np.float64)
    errors = [_decomposition_error(scaled, vectors)]
    while errors[-1] > 8 * _EPSILON * np.sqrt(len(matrix)):
        if len(errors) > max_steps:
            raise ArithmeticError(
                f"the eigenvectors did not converge; their errors were {errors}"
            )
        vectors = refine_eigenvectors(scaled, vectors)
        errors.append(_decomposition_error(scaled, vectors))

    values = (vectors * (scaled @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    signs = np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    return EigenDecomposition(
        np.ldexp(values, exponent)[order], (vectors * signs)[:, order], errors
    )


def compute_float32_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute eigenvectors with LAPACK's float32 solver directly, since ``np.linalg.eigh`` upcasts to float64."""
    _, vectors = _umath_linalg.eigh_lo(matrix.astype(np.float32), signature="f->ff")
    if not np.isfinite(vectors).all():
        raise ArithmeticError("the single-precision eigenvectors did not converge")
    return vectors


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Apply one refinement iteration to approximate eigenvectors."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    rotated = vectors.T @ (matrix @ vectors)
    rotated = (rotated + rotated.T) / 2
    values = np.diag(rotated) / (1 - np.diag(residual))
    error = 2 * (
        np.linalg.norm(rotated - np.diag(values))
        + np.abs(values).max() * np.linalg.norm(residual)
    )
    cluster_ids = _cluster_eigenvalues(values, _CLUSTER_WIDTH * error)

    # Within a cluster, the correction only restores orthogonality.
    is_separated = cluster_ids[:, None] != cluster_ids
    correction = np.divide(
        rotated + values * residual,
        values - values[:, None],
        out=residual / 2,
        where=is_separated,
    )
    vectors = vectors + vectors @ correction
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        in_cluster = cluster_ids == cluster_id
        vectors[:, in_cluster] = _solve_cluster(
            matrix, vectors[:, in_cluster], values[in_cluster].mean()
        )
    return vectors


def _cluster_eigenvalues(values: np.ndarray, max_gap: float) -> np.ndarray:
    """Assign each eigenvalue a cluster id, starting a new cluster at each gap larger than ``max_gap``."""
    order = np.argsort(values)
    return np.cumsum(np.diff(values[order], prepend=values.min()) > max_gap)[
        np.argsort(order)
    ]


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray, centre: float) -> np.ndarray:
    """Rotate a cluster's basis onto its eigenvectors. Shifting by ``centre`` widens the relative eigenvalue gaps."""
    projected = basis.T @ (matrix @ basis - centre * basis)
    return basis @ np.linalg.eigh((projected + projected.T) / 2)[1]


def _decomposition_error(matrix: np.ndarray, vectors: np.ndarray) -> float:
    """Return the larger of the relative off-diagonal error and the orthonormality error."""
    rotated = vectors.T @ (matrix @ vectors)
    diagonal = np.diag(rotated)
    off_diagonal_error = np.abs(rotated - np.diag(diagonal)).max(initial=0) / (
        np.abs(diagonal).max(initial=0) or 1
    )
    return float(
        max(
            off_diagonal_error,
            np.abs(vectors.T @ vectors - np.eye(len(matrix))).max(initial=0),
        )
    )
