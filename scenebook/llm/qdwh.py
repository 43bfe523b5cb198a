"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of A - shift * I acts as +1 on eigenvectors with eigenvalues above the shift and -1 on those below. This
gives a projector that splits the space into two invariant subspaces. Each is split again until A is diagonal on it. The
polar factor is computed with the QR-based dynamically weighted Halley (QDWH) iteration.
"""

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Six iterations suffice for any matrix that is nonsingular in double precision.
MAX_STEPS = 10
MAX_SHIFTS = 10


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal factor of the polar decomposition of a nonsingular square matrix."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    min_singular_value = EPSILON
    for _ in range(MAX_STEPS):
        a, b, c = _halley_weights(min_singular_value)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        previous = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        squared = min_singular_value**2
        min_singular_value = min(
            1.0, min_singular_value * (a + b * squared) / (1 + c * squared)
        )
        if min_singular_value > 1 - 10 * EPSILON and np.linalg.norm(
            factor - previous
        ) < np.cbrt(EPSILON):
            break
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights a, b and c for which x (a + b x^2) / (1 + c x^2) maps [`lower_bound`, 1] closest to 1."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def spectral_projector(matrix: np.ndarray, shift: float) -> np.ndarray:
    """Return the projector onto the span of the eigenvectors whose eigenvalues are above `shift`."""
    identity = np.eye(len(matrix))
    return (polar_factor(matrix - shift * identity) + identity) / 2


def _split_spectrum(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of two complementary invariant subspaces.

    The first shift is the median of the diagonal. If it coincides with an eigenvalue, retry with random shifts near the mean.
    """
    size = len(matrix)
    mean = np.trace(matrix) / size
    std = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    shift, splits = np.median(np.diag(matrix)), []
    for _ in range(MAX_SHIFTS):
        projector = spectral_projector(matrix, shift)
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = rng.standard_normal((size, size))
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
            upper_basis = basis[:, :rank]
            lower_basis = basis[:, rank:]
            coupling = np.linalg.norm(lower_basis.T @ matrix @ upper_basis)
            splits.append((coupling, upper_basis, lower_basis))
            if coupling <= tolerance:
                break
        # A shift this close to the mean has eigenvalues on both sides.
        shift = mean + rng.uniform(-1, 1) * std / np.sqrt(size)
    return min(splits, key=lambda split: split[0])[1:]


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, and its unit eigenvectors as columns.

    Signs are normalized so that the largest-magnitude entry of each vector is positive.
    """
    size = len(matrix)
    if not matrix.any():
        return np.zeros(size), np.eye(size)
    scaled = matrix / np.abs(matrix).max()
    tolerance = 10 * EPSILON * np.linalg.norm(scaled)
    rng = np.random.default_rng(0)
    pending = [(np.eye(size), scaled)]
    converged = []
    while pending:
        basis, block = pending.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(np.triu(block, 1)) <= tolerance:
            converged.append(basis)
        else:
            pending += [
                (basis @ subspace, subspace.T @ block @ subspace)
                for subspace in _split_spectrum(block, tolerance, rng)
            ]

    eigenvectors = np.hstack(converged)
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(size)]
    )
    eigenvalues = (eigenvectors * (matrix @ eigenvectors)).sum(axis=0)
    descending_order = np.argsort(-eigenvalues, kind="stable")
    return eigenvalues[descending_order], eigenvectors[:, descending_order]
