"""Singular values and right singular vectors of a square matrix by way of a bidiagonal one.

Householder reflections reduce the matrix to two diagonals. The dqds transform finds
the singular values of these to high relative accuracy, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
CLOSE = 1e-6


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """A unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size > 0 else None


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Main diagonal, upper diagonal and ``v``, such that ``a @ v`` is the bidiagonal matrix turned by a rotation."""
    a, n = a.copy(), len(a)
    v = np.eye(n)
    for k in range(n):
        left = _reflector(a[k:, k])
        if left is not None:
            a[k:, k:] -= 2 * np.outer(left, left @ a[k:, k:])
        right = _reflector(a[k, k + 1:]) if k < n - 1 else None
        if right is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ right, right)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ right, right)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform of the squared diagonals; None if ``shift`` exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + e_i
        ratio = q_next / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(e_i * ratio)
        d = (d * ratio if total > 0 else q_next) - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(main: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, blocks = [], [((main ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while blocks:
        q, e, done = blocks.pop()
        if len(q) == 1:
            found.append(done + q[0])
            continue
        for i, e_i in enumerate(e):  # a negligible coupling splits the matrix
            if e_i <= EPS ** 2 * (done + q[i]) or e_i <= EPS ** 2 * (done + q[i + 1]):
                blocks += [(q[:i + 1], e[:i], done), (q[i + 1:], e[i + 1:], done)]
                break
        else:
            if q[0] < q[-1]:  # the smallest values come out at the end
                q, e = q[::-1], e[::-1]
            # the smaller value of the last two rows is close to the smallest of all
            half, last = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            shift = last / (half + max(half * half - last, 0.0) ** 0.5) if half > 0 else 0.0
            for guess in (shift * (1 - 4 * EPS), shift * 0.75, shift * 0.25, 0.0):
                if step := _dqds(q, e, guess):
                    blocks.append((*step, done + guess))
                    break
    return np.sort(np.array(found))[::-1]


def _twisted(main: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom, and how well a vector twisted at each row solves the equations."""
    n, tiny = len(main), EPS ** 2 * value  # in place of a pivot of zero
    d, l = main ** 2, upper / main[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for i in range(n - 1):
        down[i] = d[i] * l[i] / (s[i] + d[i] or tiny)
        s[i + 1] = down[i] * l[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / (d[i] * l[i] ** 2 + p[i + 1] or tiny)
        up[i] = l[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, np.abs(s + p + value)


def right_vectors(main: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """One column for each of ``squares``, the largest squared singular values in falling order.

    Vectors of values that are equal or nearly so are made orthogonal to each other.
    """
    n = len(main)
    least = np.sqrt(squares[0]) * EPS ** 2  # keeps the quotients finite for singular matrices
    main = np.where(np.abs(main) < least, least, main)
    vectors = np.zeros((n, len(squares)))
    for k, value in enumerate(squares):
        down, up, misfit = _twisted(main, upper, value)
        near = vectors[:, :k][:, squares[:k] - value <= CLOSE * value]
        best = 0.0
        for twist in np.argsort(misfit, kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)
            size = np.linalg.norm(z)
            if size > best:
                z /= size
                z -= near @ (near.T @ z)
                best, vectors[:, k] = size, z / np.linalg.norm(z)
            if best > 0.1:
                break
    return vectors


def principal_axes(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and their right vectors, as columns.

    Values that are zero beside the largest are left out.
    """
    main, upper, v = bidiagonalise(a)
    squares = squared_singular_values(main, upper)
    squares = squares[:count][squares[:count] > squares.max(initial=0) * (len(a) * EPS) ** 2]
    return squares, v @ right_vectors(main, upper, squares) if len(squares) else np.zeros((len(a), 0))
