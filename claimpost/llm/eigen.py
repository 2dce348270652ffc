"""Compute the leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds
only the requested eigenvalues, and inverse iteration finds their eigenvectors (Golub and Van Loan,
"Matrix Computations", sections 8.3 and 8.4).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_EPSILON = np.finfo(float).eps
# Adjacent eigenvalues closer than this, relative to the spectral bound, form a cluster.
_CLUSTER_GAP = 1e-3
_BISECTIONS, _INVERSE_ITERATIONS = 64, 4


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @cached_property
    def bound(self) -> float:
        """A positive upper bound on the spectral radius, from the Gershgorin circle theorem."""
        return (
            float(np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0))
            or 1.0
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting negative pivots (the Sturm count)."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, off_diagonal_sq in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < self.bound * _EPSILON**2] = self.bound * _EPSILON**2
            counts += pivots < 0
        return counts

    def leading_eigenvalues(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, by vectorized bisection."""
        ranks = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -self.bound)
        high = np.full(count, self.bound)
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_below = self.count_below(middle) > ranks
            low = np.where(is_below, low, middle)
            high = np.where(is_below, middle, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return one eigenvector per row for ``eigenvalues``, given in descending order.

        Within a cluster, inverse iteration would keep converging to the same vector, so each
        iterate is orthogonalized against the cluster's earlier vectors. This is done twice because
        a single pass leaves too much rounding error.
        """
        vectors = np.random.default_rng(0).normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, (eigenvalue, vector) in enumerate(zip(eigenvalues, vectors)):
            if shift - eigenvalue > _CLUSTER_GAP * self.bound:
                cluster_start = i
            shift = min(eigenvalue, shift - 4 * _EPSILON * self.bound)
            cluster = vectors[cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = self._solved(shift, vector)
                for _ in range(2):
                    vector -= cluster.T @ (cluster @ vector)
                vector /= np.linalg.norm(vector)
        return vectors

    def _solved(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted, nearly singular system by Gaussian elimination with partial pivoting.

        Each row stores three coefficients starting at the pivot column, then its right-hand side.
        """
        diagonal = self.diagonal - shift
        off_diagonal = np.append(self.beside, 0)
        min_pivot, upper_rows = _EPSILON * self.bound, []
        row = np.array([diagonal[0], off_diagonal[0], 0, rhs[0]])
        for next_row in np.column_stack(
            [self.beside, diagonal[1:], off_diagonal[1:], rhs[1:]]
        ):
            pivot, other = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            pivot[0] = np.copysign(max(abs(pivot[0]), min_pivot), pivot[0])
            upper_rows.append(pivot)
            _, superdiag1, superdiag2, row_rhs = other - other[0] / pivot[0] * pivot
            row = np.array([superdiag1, superdiag2, 0, row_rhs])
        row[0] = np.copysign(max(abs(row[0]), min_pivot), row[0])

        solution = np.zeros(len(rhs) + 2)
        for i, (pivot, superdiag1, superdiag2, row_rhs) in reversed(
            list(enumerate([*upper_rows, row]))
        ):
            known_terms = superdiag1 * solution[i + 1] + superdiag2 * solution[i + 2]
            solution[i] = (row_rhs - known_terms) / pivot
        return solution[:-2]


def tridiagonalize(symmetric: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction.

    Each vector is shorter than the previous one and acts only on the trailing coordinates.
    """
    matrix, reflectors = symmetric.astype(float), []
    for k in range(1, len(matrix) - 1):
        column = matrix[k:, k - 1]
        submatrix = matrix[k:, k:]
        if not column[1:].any():
            continue
        # Scale the column to avoid underflow when squaring tiny entries.
        scale = np.abs(column).max()
        reflector = column / scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update = 2 * np.outer(reflector, product - (reflector @ product) * reflector)
        submatrix -= update + update.T
        column[0] = -signed_norm * scale
        reflectors.append(reflector)
    return Tridiagonal(matrix.diagonal().copy(), matrix.diagonal(-1).copy()), reflectors


def leading_eigenpairs(
    symmetric: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` leading eigenvalues in descending order, and their unit eigenvectors.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    tridiagonal, reflectors = tridiagonalize(symmetric)
    eigenvalues = tridiagonal.leading_eigenvalues(min(count, len(symmetric)))
    vectors = tridiagonal.eigenvectors(eigenvalues)
    for reflector in reversed(reflectors):
        trailing = vectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
    )
    return eigenvalues, vectors * np.sign(largest_entries)
