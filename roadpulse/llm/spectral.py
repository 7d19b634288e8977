"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of a shifted matrix is 1 on the eigenvectors above the shift
and -1 on those below.  It yields a projector on either invariant subspace; the matrix is
restricted to both, and each is split again until single directions are left.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor, by dynamically weighted Halley steps on QR factors.

    ``low`` bounds the least singular value from below; the weights that follow from it
    bring every singular value to 1 in about six steps.
    """
    n = len(matrix)
    x = matrix / max(np.linalg.norm(matrix), 1e-300)
    low = EPS
    for _ in range(30):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        step = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        moved = np.linalg.norm(step - x)
        x, low = (step + step.T) / 2, min(low * (a + b * low**2) / (1 + c * low**2), 1 - EPS)
        if moved < 1e-14 * n:
            break
    return x


def _split(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, or None if all eigenvalues agree to rounding."""
    n = len(matrix)
    diagonal = np.diag(matrix)
    mean = diagonal.mean()
    width = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    if width <= 4 * n * EPS * scale:
        return None
    random = np.random.default_rng(n)
    best = None
    # The mean lies strictly inside the spectrum; the shifts beside it serve if an eigenvalue equals it.
    for shift in (np.median(diagonal), mean, *(mean + width * t for t in (0.05, -0.05, 0.17, -0.17, 0.31, -0.31))):
        projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        above = int(round(float(np.trace(projector))))
        if not 0 < above < n:
            continue
        start = random.standard_normal((n, n))
        for _ in range(2):
            start = np.hstack([projector @ start[:, :above], start[:, above:] - projector @ start[:, above:]])
            start, _ = np.linalg.qr(start)
        upper, lower = start[:, :above], start[:, above:]
        left = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 10 * n * EPS * scale:
            break
    return None if best is None else best[1:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and their unit eigenvectors as columns."""
    scale = float(np.linalg.norm(matrix))
    done, open_parts = [], [np.eye(len(matrix))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ matrix @ basis
        halves = _split((part + part.T) / 2, scale) if len(part) > 1 else None
        if halves is None:
            done.append(basis)
        else:
            open_parts += [basis @ half for half in halves]
    vectors = np.hstack(done)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
