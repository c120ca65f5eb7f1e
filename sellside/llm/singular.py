"""Singular values and directions of small triangular matrices.

Householder reflections give a bidiagonal, the differential quotient-difference
algorithm with shifts (dqds) its squared singular values to high relative accuracy,
and twisted factorisations the direction of each value.
"""

from __future__ import annotations

import numpy as np

EPS, TINY = np.finfo(float).eps, np.finfo(float).tiny
CLOSE = 1e-3
# Squared singular values below this share of the largest are zero but for rounding.
NOTHING = 1e-28


def right_singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of the square matrix ``r`` in falling order, and unit directions as columns."""
    a, b, v = bidiagonal(r)
    size = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if size == 0:
        return np.zeros(len(a)), v
    a, b = np.abs(a) / size, b / size * np.sign(a[:-1] + (a[:-1] == 0))
    a = np.maximum(a, EPS * EPS)
    b[np.abs(b) <= EPS * np.sqrt(a[:-1] * a[1:])] = 0
    values, vectors = np.zeros(len(a)), np.zeros((len(a), len(a)))
    cuts = [0, *(np.flatnonzero(b == 0) + 1), len(a)]
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        values[i:j] = dqds(a[i:j] ** 2, b[i : j - 1] ** 2)
        vectors[i:j, i:j] = directions(a[i:j], b[i : j - 1], values[i:j])
    order = np.argsort(-values, kind="stable")
    return values[order] * size * size, (v @ vectors)[:, order]


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' r V``, and V, by Householder reflections."""
    b, d = r.astype(float).copy(), r.shape[1]
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        size = np.abs(x).max(initial=0)
        if size == 0 or len(x) < 2:
            return np.zeros(len(x))
        u = x / size
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        return u / np.linalg.norm(u)

    for k in range(d):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        u = reflector(b[k, k + 1 :])
        b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ u, u)
        v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, in falling order, of a bidiagonal with squared diagonal ``q`` and upper diagonal ``e``.

    A shift beyond the least value shows as a negative pivot and is tried again
    smaller. Parts between vanished off-diagonals are solved one by one.
    """
    found, open_parts = [], [(q.copy(), e.copy(), 0.0)]
    while open_parts:
        q, e, shifted = open_parts.pop()
        while len(q) > 1:
            gone = np.flatnonzero(e <= np.maximum(EPS * EPS * (shifted + np.minimum(q[:-1], q[1:])), TINY))
            if len(gone):
                k = gone[-1] + 1
                open_parts.append((q[:k], e[: k - 1], shifted))
                q, e = q[k:], e[k:]
                continue
            if q[0] < q[-1]:  # small values converge fastest at the end
                q, e = q[::-1], e[::-1]
            shift = _guess(q, e)
            while (step := _transform(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * EPS * q[-1] else 0.0
            (q, e), shifted = step, shifted + shift
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _guess(q: np.ndarray, e: np.ndarray) -> float:
    """A shift slightly below the lesser eigenvalue of the last two rows, which bounds the least value from above."""
    above, below, off = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    half = (above - below) / 2
    return max(0.0, 0.99 * (below - off / (half + np.hypot(half, np.sqrt(off))))) if half >= 0 else 0.99 * min(q[-1], max(above - off / abs(half), 0.0))


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One step with ``shift``; None if the shift exceeds the least value."""
    new_q, new_e, d = np.empty(len(q)), np.empty(len(e)), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            new_e[i], d = 0.0, q[i + 1] - shift
            continue
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def directions(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of an unreduced bidiagonal for its squared singular values.

    Where values nearly agree, further steps of inverse iteration on the same
    factorisation keep the vectors orthogonal to each other.
    """
    n = len(a)
    found, start = np.zeros((n, n)), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[k - 1] + NOTHING:
            start = k
        solve, twist = _twisted(a * a, b / a[:-1], value)
        x = np.zeros(n)
        x[twist] = 1
        near = found[:, start:k]
        if start < k:
            x = np.cos(np.arange(n) * (k + 1.0)) + x
        for _ in range(1 if start == k else 4):
            x = solve(x - near @ (near.T @ x))
            x /= np.abs(x).max()
            x -= near @ (near.T @ x)
            x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        found[:, k] = x
    return found


def _twisted(d: np.ndarray, l: np.ndarray, value: float):
    """Solver for ``L D L' - value`` through its twisted factorisation, and the row where the twist is least."""
    n = len(d)
    plus, lower, s = np.empty(n), np.empty(n - 1), np.full(n, -value)
    minus, upper, p = np.empty(n), np.empty(n - 1), np.empty(n)
    nonzero = lambda x: x if abs(x) > EPS * EPS else EPS * EPS
    for i in range(n - 1):
        plus[i] = nonzero(s[i] + d[i])
        lower[i] = d[i] * l[i] / plus[i]
        s[i + 1] = lower[i] * l[i] * s[i] - value
    p[n - 1] = d[n - 1] - value
    for i in range(n - 2, -1, -1):
        minus[i + 1] = nonzero(d[i] * l[i] * l[i] + p[i + 1])
        upper[i] = d[i] * l[i] / minus[i + 1]
        p[i] = p[i + 1] * d[i] / minus[i + 1] - value
    twists = s + p + value
    r = int(np.abs(twists).argmin())
    pivots = np.concatenate([plus[:r], [nonzero(twists[r])], minus[r + 1 :]])

    def solve(x: np.ndarray) -> np.ndarray:
        y = x.copy()
        for i in range(r):
            y[i + 1] -= lower[i] * y[i]
        for i in range(n - 1, r, -1):
            y[i - 1] -= upper[i - 1] * y[i]
        y /= pivots
        for i in range(r - 1, -1, -1):
            y[i] -= lower[i] * y[i + 1]
        for i in range(r + 1, n):
            y[i] -= upper[i - 1] * y[i - 1]
        return y

    return solve, r
