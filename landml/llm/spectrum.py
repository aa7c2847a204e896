"""Eigenvalues and eigenvectors of a growing sum of outer products."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# The error of a root is squared in each step.
STEPS = 7


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one above each of the rising ``poles``.

    Returns the roots, and ``poles[j] - root[i]`` at ``[i, j]`` without the rounding of a subtraction.
    """
    half = np.diff(poles, append=poles[-1] + weights.sum()) / 2
    middle = poles + half
    upper = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
    # Distances are measured from the nearer pole; above the last root there is none.
    nearer = np.arange(len(poles)) + upper
    nearer[-1] = len(poles) - 1
    apart = poles - poles[nearer][:, None]
    rows = np.arange(len(poles))
    own, others = weights[nearer], np.broadcast_to(weights, apart.shape).copy()
    others[rows, nearer] = 0
    apart[rows, nearer] = 1  # no weight, so any number but zero
    side = np.where(upper, -1.0, 1.0)
    side[-1] = 1
    far = half * (1 + (upper & (nearer == rows)))
    at = side * half / 2
    for _ in range(STEPS):
        # All terms but the nearer pole's change little here, so a line stands for them.
        inverse = 1 / (apart - at[:, None])
        terms = others * inverse
        slope = (terms * inverse).sum(axis=1)
        level = side * (1 + terms.sum(axis=1) - slope * at)
        root = np.sqrt(level**2 + 4 * slope * own)
        falling = level < 0
        at = np.where(falling, root - level, 2 * own) / np.where(falling, 2 * slope, root + level)
        at = side * np.minimum(at, far)
    apart[rows, nearer] = 0
    return poles[nearer] + at, apart - at[:, None]


class Spectrum:
    """The scatter of the vectors seen so far around their mean, as ``vectors @ diag(values) @ vectors.T``.

    ``values`` rise. Every change is a rank-one update: the new eigenvalues
    are the roots of a secular equation, and directions that the update does
    not touch are left out of it.
    """

    def __init__(self, dims: int):
        self.n = 0
        self.mean = np.zeros(dims)
        self.values = np.zeros(dims)
        self.vectors = np.eye(dims)

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        off = vector - self.mean
        self.n += 1
        self.mean = self.mean + off / self.n
        self.update(off * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors that ``other`` has seen, direction by direction."""
        if not other.n:
            return
        n, off = self.n + other.n, other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        self.update(off * np.sqrt(self.n * other.n / n))
        self.mean, self.n = self.mean + off * (other.n / n), n

    def update(self, change: np.ndarray) -> None:
        """Add the outer product of ``change`` with itself."""
        values, vectors, z = self.values, self.vectors, change @ self.vectors
        length = float(np.sqrt(z @ z))
        tiny = 8 * EPS * max(abs(values[-1]), length**2)
        if length**2 <= tiny * EPS:
            return
        # Of equal eigenvalues, a rotation leaves all but one untouched by the update.
        for i in np.flatnonzero(np.diff(values) <= tiny):
            r = np.hypot(z[i], z[i + 1])
            if z[i] and r:
                c, s = z[i + 1] / r, z[i] / r
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, r
        open_ = np.abs(z) * length > tiny
        # Rotations above may leave neighbours among the open ones that are equal still; keep their poles apart.
        poles = values[open_]
        poles = np.maximum.accumulate(poles + np.arange(len(poles)) * (tiny * EPS))
        if not len(poles):
            return
        roots, apart = _secular_roots(poles, z[open_] ** 2)
        # Weights for which these roots are exact keep the new directions orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        weights = np.sqrt(np.abs(np.prod(apart / between, axis=0))) * np.sign(z[open_])
        turned = weights / apart
        turned /= np.sqrt((turned**2).sum(axis=1, keepdims=True))
        values, vectors = values.copy(), vectors.copy()
        values[open_], vectors[:, open_] = roots, vectors[:, open_] @ turned.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]
