"""The largest eigenpairs of a symmetric matrix that is known only by its products.

Jacobi-Davidson: the wanted pairs are read off a small subspace (Rayleigh-Ritz).
For each pair that is not yet exact, a few steps of MINRES solve the correction
equation, in which the pair itself and all locked ones are projected out, and the
solutions widen the subspace.  All corrections advance together, so one step
costs one product of the matrix with a few columns, however many are wanted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Steps of MINRES for a correction, and by how much they should reduce its residual.
INNER_STEPS = 12
INNER_GAIN = 0.03
_EPS = np.finfo(float).eps


def minres(product: Product, right: np.ndarray, steps: int, gain: float) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, for each column on its own.

    Stops after ``steps`` products, or when every residual is down to ``gain`` of its start.
    """
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    start = np.linalg.norm(right, axis=0)
    beta, left = np.zeros_like(start), start.copy()
    v, v_before = over(right, np.broadcast_to(start, right.shape)), np.zeros_like(right)
    cos, cos_before = np.ones_like(start), np.ones_like(start)
    sin, sin_before = np.zeros_like(start), np.zeros_like(start)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_before
        beta_next = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        size = np.hypot(delta, beta_next)
        w, w_before = over(v - (sin * alpha + cos_before * cos * beta) * w - sin_before * beta * w_before, np.broadcast_to(size, v.shape)), w
        cos, cos_before = over(delta, size), cos
        sin, sin_before = over(beta_next, size), sin
        x = x + cos * left * w
        left = -sin * left
        if (np.abs(left) <= gain * start).all():
            break
        v, v_before, beta = over(p, np.broadcast_to(beta_next, p.shape)), v, beta_next
    return x


def _new_directions(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``columns`` add to the orthonormal ``basis``."""
    found = basis
    for column in columns.T:
        size = np.linalg.norm(column)
        for _ in range(3):  # again, until rounding no longer matters
            column = column - found @ (found.T @ column)
        if size > 0 and np.linalg.norm(column) > 1e-10 * size and found.shape[1] < len(column):
            column = column / np.linalg.norm(column)
            column = column - found @ (found.T @ column)
            found = np.column_stack([found, column / np.linalg.norm(column)])
    return found[:, basis.shape[1] :]


def largest_eigenpairs(product: Product, width: int, count: int, rounds: int = 60, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix (symmetric, ``width`` wide, no negative
    eigenvalues) with the columns it is given.  A pair is locked once its residual
    is down to the rounding error of such a product.  Fewer pairs come back if the
    matrix has fewer eigenvalues above 0.
    """
    count = min(count, width)
    most = min(width, 12 * count)
    basis = _new_directions(np.zeros((width, 0)), np.random.default_rng(seed).normal(size=(width, min(width, 3 * count))))
    images = product(basis)
    for _ in range(rounds):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        pairs, theta = basis @ turn[:, :count], values[:count]
        residuals = images @ turn[:, :count] - pairs * theta
        exact = np.linalg.norm(residuals, axis=0) <= 8 * np.sqrt(width) * _EPS * max(values[0], 0)
        if exact.all() or basis.shape[1] == width:
            real = theta > width * _EPS * max(values[0], 0)
            return theta[real], pairs[:, real]
        if basis.shape[1] + count > most and most < width:  # start again from the best part
            keep = turn[:, : 3 * count]
            basis, images = basis @ keep, images @ keep
        open_pairs = np.flatnonzero(~exact)
        own, shift = pairs[:, open_pairs], theta[open_pairs]
        locked = pairs[:, exact]

        def outside(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - own * (own * x).sum(axis=0)

        steps = minres(lambda x: outside(product(outside(x)) - shift * outside(x)), outside(-residuals[:, open_pairs]), INNER_STEPS, INNER_GAIN)
        added = _new_directions(basis, np.column_stack([steps, residuals[:, open_pairs]]) if len(open_pairs) else steps)
        if not added.shape[1]:
            added = _new_directions(basis, np.random.default_rng(seed).normal(size=(width, count)))
        basis, images = np.column_stack([basis, added]), np.column_stack([images, product(added)])
    raise ArithmeticError(f"{np.count_nonzero(~exact)} eigenpairs are not exact after {rounds} rounds")
