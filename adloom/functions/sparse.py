"""Solver for `x - A x = b` with a sparse `A` of norm at most 1 and multiple right-hand sides."""

from __future__ import annotations

from collections import deque

import numpy as np

TOLERANCE = 1e-14
DIRECTIONS_KEPT = 16


class SparseMatrix:
    """A square sparse matrix built from coordinate (COO) entries."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> None:
        order = np.argsort(rows, kind="stable")
        self._rows, self._starts = np.unique(rows[order], return_index=True)
        self._columns = columns[order]
        self._values = values[order]

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product for each row of `vectors`."""
        products = np.zeros_like(vectors)
        terms = vectors.take(self._columns, axis=1) * self._values
        products[:, self._rows] = np.add.reduceat(terms, self._starts, axis=1)
        return products

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve `x - A x = b` for each row `b` of `rhs` by generalized conjugate residuals (GCR).

        Unlike summing matrix powers, this converges quickly even if some walks are very long.
        """
        solutions = np.zeros_like(rhs)
        residuals = rhs.copy()
        squared_tolerance = TOLERANCE**2 * _rowwise_dot(rhs, rhs)
        history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=DIRECTIONS_KEPT)
        while (
            unconverged := _rowwise_dot(residuals, residuals) > squared_tolerance
        ).any():
            direction = residuals * unconverged
            image = direction - self.times(direction)
            for prev_direction, prev_image in history:
                projection = _rowwise_dot(image, prev_image)
                direction -= projection * prev_direction
                image -= projection * prev_image
            norm = np.where(unconverged, np.sqrt(_rowwise_dot(image, image)), 1)
            direction, image = direction / norm, image / norm
            step_size = _rowwise_dot(residuals, image)
            solutions += step_size * direction
            residuals -= step_size * image
            history.append((direction, image))
        return solutions


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)[:, None]
