"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor ``U`` of ``A - shift * I`` is its matrix sign, so ``(U + I) / 2`` projects onto the
eigenvectors with eigenvalues above the shift. In a basis of that subspace and its complement, the
matrix is block diagonal, and the two blocks are split recursively.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ATTEMPTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration, whose weights drive all singular
    values from a lower bound towards 1 at the optimal rate for an iteration of this form. Starting
    from a bound of machine epsilon, it converges in six iterations.
    """
    size, lower_bound = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    while 1 - lower_bound > 5 * _EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q1, q2 = np.split(
            np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q, 2
        )
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q1 @ q2.T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and unit eigenvectors as columns.

    Subspaces that contain none of the top ``k`` eigenvectors are not split further.
    """
    tolerance = 4 * np.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    eigenvectors = np.empty((len(matrix), 0))
    subspaces = [np.eye(len(matrix))]
    while subspaces and eigenvectors.shape[1] < k:
        basis = subspaces.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            eigenvectors = np.hstack([eigenvectors, basis])
        else:
            upper_basis, lower_basis = _split_spectrum(block, tolerance, rng)
            subspaces += [basis @ lower_basis, basis @ upper_basis]
    eigenvalues = np.einsum("ij,ij->j", eigenvectors, matrix @ eigenvectors)
    top_indices = np.argsort(-eigenvalues, kind="stable")[:k]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift.

    The first shift is the mean eigenvalue, which has eigenvalues on both sides. If it is too close
    to one for an accurate split, nearby random shifts are tried and the split with the smallest
    off-diagonal residual is used.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - block.trace() / size * identity
    shifts = (
        np.linalg.norm(centred) / size * np.append(0, rng.uniform(-1, 1, _MAX_ATTEMPTS))
    )
    splits = []
    for shift in shifts:
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = min(max(round(projector.trace()), 1), size - 1)
        basis = rng.normal(size=(size, size))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], "complete").Q
        upper_basis, lower_basis = np.hsplit(basis, [rank])
        splits.append(
            (
                np.linalg.norm(lower_basis.T @ centred @ upper_basis),
                [upper_basis, lower_basis],
            )
        )
        if splits[-1][0] <= tolerance:
            break
    return min(splits, key=lambda split: split[0])[1]
