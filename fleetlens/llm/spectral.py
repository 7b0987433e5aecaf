"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of a symmetric matrix is its sign: +1 on the
eigenvectors with positive eigenvalues, -1 on the others.  Shifting the
matrix first moves that border, so each polar decomposition gives projectors
on the eigenvectors above and below the shift.  The matrix is then restricted
to either side and split again, until single components remain.

Polar factors come from the dynamically weighted Halley iteration, which
needs nothing but QR decompositions.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a`` (square, not zero); singular values of rounding size may not converge."""
    x, low = a / np.linalg.norm(a), _EPS
    eye, settled = np.eye(len(a)), 0
    while settled < 2:
        settled += low > 1 - 1e-12
        square = min(low * low, 1.0)
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.concatenate((np.sqrt(c) * x, eye)))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        low = min(low * (weight + b * square) / (1 + c * square), 1.0)
    return x


def _range_basis(projector: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``projector`` keeps."""
    basis, _ = np.linalg.qr(projector @ start)
    basis, _ = np.linalg.qr(projector @ basis)
    return basis


def _split(block: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the invariant subspaces above and below about the mean eigenvalue; neither is empty.

    Some eigenvalue lies at least ``spread / n`` above the mean and one below
    it.  Where a shift hits an eigenvalue, another one in between is tried.
    """
    n = len(block)
    eye = np.eye(n)
    start = np.random.default_rng(n).standard_normal((n, n))
    for step in (0.0, 0.37, -0.37, 0.71, -0.71, 0.13, -0.13):
        sign = polar_factor(block - (np.trace(block) / n + step * spread / n) * eye)
        sign = (sign + sign.T) / 2
        above = round((n + np.trace(sign)) / 2)
        if np.abs(sign @ sign - eye).max() < 1e-10 and 0 < above < n:
            return _range_basis((eye + sign) / 2, start[:, :above]), _range_basis((eye - sign) / 2, start[:, above:])
    raise ArithmeticError("no shift separates the eigenvalues")


def leading_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as rows.

    Only subspaces that can hold one of them are split.  Eigenvalues that are
    equal up to rounding share a subspace; any orthonormal basis of it serves.
    """
    size = np.linalg.norm(a)
    todo, values, vectors = [(a, np.eye(len(a)))], [], []
    while todo and len(values) < count:
        block, basis = todo.pop()
        n = len(block)
        mean = np.trace(block) / n
        spread = np.linalg.norm(block - mean * np.eye(n))
        if n == 1 or spread <= 8 * n * _EPS * size:
            values += [mean] * n
            vectors += list(basis.T)
            continue
        above, below = _split(block, spread)
        for part in (below, above):
            inner = part.T @ block @ part
            todo.append(((inner + inner.T) / 2, basis @ part))
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(a))
