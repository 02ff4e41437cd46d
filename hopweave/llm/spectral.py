"""Eigendecomposition by QDWH spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor ``U`` of a shifted symmetric matrix shares the matrix's eigenvectors, with
eigenvalue 1 above the shift and -1 below it. ``(U + I) / 2`` therefore projects onto the invariant
subspace above the shift. That subspace and its complement are split recursively until all blocks
are diagonal.
"""

from collections.abc import Iterator

import numpy as np

from hopweave.errors import ConvergenceError

EPSILON = np.finfo(np.float64).eps

# A shift fails only if it coincides with an eigenvalue, so the first retry almost always succeeds.
MAX_SHIFTS = 20


def eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield ``(eigenvalue, unit eigenvector)`` pairs of a symmetric matrix in descending order.

    Subspaces are split lazily, so taking only the leading pairs is cheaper than computing all.
    """
    tolerance = EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    stack = [(matrix, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            order = np.argsort(-diagonal, kind="stable")
            yield from zip(diagonal[order], basis.T[order], strict=True)
        else:
            for subspace in _split_spectrum(block, rng):
                stack.append(
                    (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses the dynamically weighted Halley iteration. ``lower_bound`` bounds the singular values and
    converges to 1 in six iterations. Each iteration uses a QR factorisation instead of a matrix
    inverse for numerical stability.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while lower_bound < 1 - 10 * EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = _symmetrize(
            b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights that map singular values in ``[lower_bound, 1]`` closest to 1."""
    d = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + d)
    a = (
        root
        + np.sqrt(8 - 4 * d + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)) / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a shift and return orthonormal bases of the invariant subspaces below and above it."""
    size, identity = len(block), np.eye(len(block))
    block = block - np.trace(block) / size * identity
    norm = np.linalg.norm(block)
    shift = np.median(np.diag(block))
    for _ in range(MAX_SHIFTS):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = rng.standard_normal((size, rank))
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :rank], "complete").Q
            upper_basis, lower_basis = np.hsplit(basis, [rank])
            if (
                np.linalg.norm(lower_basis.T @ block @ upper_basis)
                <= 10 * size * EPSILON * norm
            ):
                return lower_basis, upper_basis
        # The trace is zero, so there are eigenvalues on both sides of any shift in this range.
        shift = rng.uniform(-norm, norm) / size
    raise ConvergenceError(f"none of {MAX_SHIFTS} shifts splits the spectrum")


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
