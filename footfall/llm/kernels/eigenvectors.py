"""Symmetric eigendecomposition, estimated in single precision and refined in double precision.

The iterative refinement uses only matrix products and converges quadratically (Ogita and Aishima,
2018). It cannot resolve eigenvalues that are closer than the remaining error. Each such cluster is
shifted to zero, which widens its relative gaps, and solved separately (Ogita and Aishima, 2019).
"""

import numpy as np

_MACHINE_EPSILON = np.finfo(np.float64).eps
# The remaining error is the square of the last correction, which at this size is rounding noise.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 12


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, and the unit eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    vectors = _solve_eigenvectors(matrix)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def estimate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute single-precision eigenvectors, first scaling the matrix into float32 range."""
    scaled = matrix / (np.abs(matrix).max() or 1)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run one refinement step, and return the updated vectors and the unresolved clusters.

    Each cluster holds the indices of columns that could only be orthonormalized, not separated.
    """
    residual = np.eye(vectors.shape[1]) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    # Both must be exactly symmetric, or their rounding errors cause a loss of orthogonality.
    residual = (residual + residual.T) / 2
    projected = (projected + projected.T) / 2
    values = projected.diagonal() / (1 - residual.diagonal())
    spectral_radius = np.abs(values).max()
    error_bound = 2 * (
        np.linalg.norm(projected - np.diag(values))
        + spectral_radius * np.linalg.norm(residual)
    )

    order = values.argsort()
    # For gaps below the second bound, rounding noise alone would prevent convergence.
    is_cluster_boundary = np.diff(values[order]) > max(
        error_bound, spectral_radius * _MACHINE_EPSILON / _CONVERGENCE_TOLERANCE
    )
    cluster_ids = np.empty(len(order), np.int64)
    cluster_ids[order] = np.append(0, is_cluster_boundary.cumsum())
    is_separated = cluster_ids[:, None] != cluster_ids
    gaps = np.where(is_separated, values - values[:, None], 1)
    correction = np.where(
        is_separated, (projected + values * residual) / gaps, residual / 2
    )
    clusters = [
        indices
        for indices in np.split(order, np.flatnonzero(is_cluster_boundary) + 1)
        if len(indices) > 1
    ]
    return vectors + vectors @ correction, clusters


def _solve_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max())[1])
    vectors = estimate_eigenvectors(matrix).astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        previous, (vectors, clusters) = vectors, refine_eigenvectors(matrix, vectors)
        if np.abs(vectors - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    for cluster in clusters:
        basis = vectors[:, cluster]
        projected = basis.T @ matrix @ basis
        shifted = (projected + projected.T) / 2 - projected.diagonal().mean() * np.eye(
            len(cluster)
        )
        # Below this threshold, the eigenvalues are equal to double precision and any basis works.
        if np.abs(np.triu(shifted, 1)).max() > _MACHINE_EPSILON:
            vectors[:, cluster] = basis @ _solve_eigenvectors(shifted)
    return vectors
