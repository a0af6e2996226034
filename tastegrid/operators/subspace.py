"""An expanding search subspace over songs, for solvers that minimise passes over the matrix.

A pass over the matrix costs about the same for a block of directions as for one. Both the SVD and
the sparse regression therefore add a whole block per pass, then solve the projected problem exactly
in the accumulated subspace.
"""

import numpy as np

from tastegrid.operators.matrix import Panel, SparseMatrix

# Squared-norm thresholds below which components of unit vectors are treated as numerical noise:
# one for the first projection, and one for the reorthogonalisation that restores full precision.
_NOISE_LEVELS = (1e-13, 0.25)


class Subspace:
    """An orthonormal ``basis`` Q, its ``image`` A'AQ and the small matrix ``projected`` Q'A'AQ."""

    def __init__(self, matrix: SparseMatrix):
        self._matrix = matrix
        self.basis: Panel | None = None
        self.image: Panel | None = None
        self.projected = np.zeros((0, 0))

    @property
    def size(self) -> int:
        return len(self.projected)

    def extend(self, directions: Panel) -> bool:
        """Extend the basis with ``directions`` in one pass. Return False if it already spans them."""
        block = self._new_directions(directions)
        if block is None:
            return False
        image = self._matrix.there_and_back(block)
        old_size = self.size
        self.basis = self.basis.beside(block).settled() if old_size else block
        self.image = self.image.beside(image).settled() if old_size else image
        new_cols = self.basis.inner(image)
        self.projected = np.vstack(
            [np.hstack([self.projected, new_cols[:old_size]]), new_cols.T]
        )
        return True

    def shrink(self, coefficients: np.ndarray) -> None:
        """Reduce the basis to ``basis @ coefficients``; the coefficient columns must be orthonormal."""
        self.basis = (self.basis @ coefficients).settled()
        self.image = (self.image @ coefficients).settled()
        self.projected = coefficients.T @ self.projected @ coefficients

    def _new_directions(self, directions: Panel) -> Panel | None:
        norms = np.sqrt(directions.gram().diagonal())
        if not norms.any():
            return None
        block = directions @ (np.eye(len(norms))[:, norms > 0] / norms[norms > 0])
        for threshold in _NOISE_LEVELS:
            if self.size:
                block = (block - self.basis @ self.basis.inner(block)).settled()
            eigenvalues, eigenvectors = np.linalg.eigh(block.gram())
            is_independent = eigenvalues > threshold
            if not is_independent.any():
                return None
            block = block @ (
                eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
            )
        return block.settled()
