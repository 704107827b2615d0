"""Singular values and right singular vectors of a small square matrix, computed without forming its Gram matrix.

Householder reflections reduce the matrix to upper bidiagonal form. The dqds iteration (Fernando and Parlett, 1994)
computes its squared singular values to high relative accuracy, and a twisted factorization (Dhillon and
Parlett, 2004) gives the corresponding singular vectors.
"""

from math import sqrt

import numpy as np

_EPS = float(np.finfo(float).eps)
# Eigenvectors need explicit reorthogonalization when the relative gap between their eigenvalues is below this.
_CLUSTER_GAP = 1e-3
# Fractions of an upper bound on the smallest eigenvalue, tried as shifts until one keeps the matrix definite.
_SHIFT_FRACTIONS = (1 - 1e-6, 0.99, 0.75, 0.25, 0.0)
_INVERSE_ITERATIONS = 3


def leading_singular_pairs(
    matrix: np.ndarray, max_rank: int, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_rank`` descending singular values above ``rtol`` times the largest, and right vectors as rows."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((0, size))
    diagonal, superdiagonal, right_basis = bidiagonalize(matrix / scale)
    # Split the matrix into independent blocks wherever a superdiagonal entry is within rounding error of zero.
    splits = [0, *np.flatnonzero(np.abs(superdiagonal) <= _EPS) + 1, size]
    blocks = {
        start: (diagonal[start:stop], superdiagonal[start : stop - 1])
        for start, stop in zip(splits, splits[1:])
    }
    spectrum = sorted(
        ((value, start) for start, block in blocks.items() for value in dqds(*block)),
        reverse=True,
    )
    selected = [
        (value, start)
        for value, start in spectrum[:max_rank]
        if value > rtol**2 * spectrum[0][0]
    ]

    vectors = np.zeros((len(selected), size))
    for start, block in blocks.items():
        rows = [
            row for row, (_, block_start) in enumerate(selected) if block_start == start
        ]
        vectors[rows, start : start + len(block[0])] = twisted_vectors(
            *block, [selected[row][0] for row in rows]
        )
    return scale * np.sqrt([value for value, _ in selected]), vectors @ right_basis.T


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor a square matrix as U B V' with U and V orthogonal. Return B's diagonal, B's superdiagonal and V."""
    work = np.array(matrix, float)
    right_basis = np.eye(len(matrix))
    for step in range(len(work) - 1):
        submatrix = work[step:, step:]
        reflector = _householder_vector(submatrix[:, 0])
        submatrix -= np.outer(reflector, reflector @ submatrix)
        reflector = _householder_vector(submatrix[0, 1:])
        for columns in (submatrix[:, 1:], right_basis[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, reflector)
    return np.diag(work), np.diag(work, 1), right_basis


def dqds(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Return the squared singular values, in descending order, of a bidiagonal matrix with superdiagonal ``above``."""
    eigenvalues = []
    stack = [((diagonal**2).tolist(), (above**2).tolist(), 0.0, 0.0)]
    while stack:
        q, e, total_shift, bound = stack.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
        elif split := _find_split_index(q, e, total_shift):
            stack += [
                (q[:split], e[: split - 1], total_shift, 0.0),
                (q[split:], e[split:], total_shift, 0.0),
            ]
        else:
            attempts = (
                (fraction * bound, _dqds_transform(q, e, fraction * bound))
                for fraction in _SHIFT_FRACTIONS
            )
            shift, (q, e, min_pivot) = next(
                attempt for attempt in attempts if attempt[1]
            )
            stack.append(
                (
                    q,
                    e,
                    total_shift + shift,
                    min(min_pivot, _min_trailing_eigenvalue(q, e)),
                )
            )
    return sorted(eigenvalues, reverse=True)


def twisted_vectors(
    diagonal: np.ndarray, above: np.ndarray, eigenvalues: list[float]
) -> np.ndarray:
    """Return orthonormal eigenvectors of B'B, as rows, for its leading ``eigenvalues`` given in descending order."""
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    rng = np.random.default_rng(0)
    for row, value in enumerate(eigenvalues):
        cluster_vectors = vectors[:row][
            np.array(eigenvalues[:row]) < value * (1 + _CLUSTER_GAP)
        ]
        vector = _normalize(_TwistedFactorization(diagonal, above, value).solve())
        if np.linalg.norm(cluster_vectors @ vector) > 0.5:
            # Numerically repeated eigenvalue: use inverse iteration to find another vector in the shared eigenspace.
            perturbed = _TwistedFactorization(diagonal, above, value * (1 + 64 * _EPS))
            vector = rng.standard_normal(len(diagonal))
            for _ in range(_INVERSE_ITERATIONS):
                vector = perturbed.solve(_orthogonalize(vector, cluster_vectors))
        vectors[row] = _orthogonalize(vector, cluster_vectors)
    return vectors


class _TwistedFactorization:
    """Top-down and bottom-up factorizations of B'B - shift, joined at the twist index with the smallest absolute pivot."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, shift: float):
        q = (diagonal**2).tolist()
        e = (above**2).tolist()
        tiny = _EPS**2 * shift
        forward_pivots, forward_aux = [], [-shift]
        for q_i, e_i in zip(q, e):
            forward_pivots.append(q_i + forward_aux[-1] or tiny)
            forward_aux.append(e_i * forward_aux[-1] / forward_pivots[-1] - shift)
        backward_pivots = []
        backward_aux = [q[-1] - shift]
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            backward_pivots.append(e_i + backward_aux[-1] or tiny)
            backward_aux.append(q_i * backward_aux[-1] / backward_pivots[-1] - shift)
        twist_pivots = np.array(forward_aux) + backward_aux[::-1] + shift
        self._twist = twist = int(np.abs(twist_pivots).argmin())
        self._pivots = np.array(
            [
                *forward_pivots[:twist],
                twist_pivots[twist] or tiny,
                *backward_pivots[::-1][twist:],
            ]
        )
        self._multipliers = (
            diagonal[:-1] * above / np.delete(self._pivots, twist)
        ).tolist()

    def solve(self, rhs: np.ndarray | None = None) -> np.ndarray:
        """Solve (B'B - shift) x = ``rhs``. The default, the unit vector at the twist index, gives an eigenvector."""
        size, twist = len(self._pivots), self._twist
        values = (np.eye(1, size, twist)[0] if rhs is None else rhs).tolist()
        # Pair each row with the adjacent row closer to the twist index, working inwards from both ends.
        row_pairs = [
            *((row, row + 1) for row in range(twist)),
            *((row, row - 1) for row in range(size - 1, twist, -1)),
        ]
        for outer, inner in row_pairs:
            values[inner] -= self._multipliers[min(outer, inner)] * values[outer]
        values = (values / self._pivots).tolist()
        for outer, inner in reversed(row_pairs):
            values[outer] -= self._multipliers[min(outer, inner)] * values[inner]
        return np.array(values)


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], float] | None:
    """Return q, e and the minimum pivot after one dqds step, or None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e = [], []
    pivot = min_pivot = q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        ratio = q_next / new_q[-1]
        new_e.append(e_i * ratio)
        pivot = pivot * ratio - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*new_q, pivot], new_e, min_pivot)


def _find_split_index(q: list[float], e: list[float], total_shift: float) -> int:
    """Return an index where splitting the matrix preserves its eigenvalues up to rounding error, or 0 if none exists."""
    if e[-1] <= _EPS**2 * (total_shift + q[-1]):
        return len(e)
    min_e = min(e)
    return e.index(min_e) + 1 if min_e <= _EPS**2 * total_shift else 0


def _min_trailing_eigenvalue(q: list[float], e: list[float]) -> float:
    """Return the smaller eigenvalue of the trailing 2x2 block, an upper bound on the matrix's smallest eigenvalue."""
    trace = q[-2] + q[-1] + e[-1]
    det_over_trace = q[-2] / trace * q[-1]
    return 2 * det_over_trace / (1 + sqrt(max(0.0, 1 - 4 * det_over_trace / trace)))


def _householder_vector(column: np.ndarray) -> np.ndarray:
    """Return v such that I - v v' maps ``column`` onto the first axis, or a zero vector if it is already aligned."""
    if not column[1:].any():
        return np.zeros(len(column))
    reflector = _normalize(column)
    reflector[0] += np.copysign(1, reflector[0])
    return sqrt(2) * _normalize(reflector)


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    # A second Gram-Schmidt pass removes the rounding error left by the first.
    for _ in range(2):
        vector = _normalize(vector - basis.T @ (basis @ vector))
    return vector


def _normalize(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)
