"""Alternating least squares (ALS) losses, and a solver for rows held entirely in one batch."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

from tastegrid.kernels.sparse import SparseRows


@dataclass(frozen=True)
class Loss(ABC):
    """A loss that is quadratic in one vector ``x`` when the other side's factors ``f`` are fixed.

    Its minimiser solves ``(share * base + sum(weight * f f')) x = sum(target * f)``, where the
    sums run over the observed cells of ``x``.
    """

    reg: float

    def __post_init__(self) -> None:
        if not self.reg > 0:
            raise ValueError("reg must be positive, or the minimiser is not unique")

    @abstractmethod
    def terms(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-negative weight and the target of each cell."""

    def base(self, gram: np.ndarray) -> np.ndarray:
        """Return the matrix shared by all systems, given the Gram matrix of the fixed factors."""
        return gram + self.reg * np.eye(len(gram))

    def share(self, cells: np.ndarray) -> np.ndarray:
        """Return the base matrix multiplier for each system, given its cell count."""
        return np.ones_like(cells)


class ImplicitLoss(Loss):
    """Implicit-feedback loss (Hu, Koren and Volinsky, ICDM 2008).

    Sums ``(1 + w)(1 - x.f)^2`` per cell of weight ``w`` and ``(x.f)^2`` per unobserved pair, plus
    ``reg |x|^2``. Unobserved pairs contribute only through the Gram matrix.
    """

    def terms(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values, 1.0 + values


class ObservedLoss(Loss):
    """Explicit-feedback loss: ``(value - x.f)^2 + reg |x|^2`` summed over observed cells only."""

    def terms(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.ones_like(values), values

    def base(self, gram: np.ndarray) -> np.ndarray:
        return self.reg * np.eye(len(gram))

    def share(self, cells: np.ndarray) -> np.ndarray:
        return cells


def solve_batch(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of linear systems, falling back to the pseudoinverse if any is singular.

    This can happen when values are so large that the regularisation term is lost to rounding.
    """
    try:
        return np.linalg.solve(lhs, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(lhs) @ rhs


def solve_rows(
    rows: SparseRows, fixed: np.ndarray, loss: Loss, gram: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's exact minimiser. If ``fixed`` is a subset, pass the full side's ``gram``.

    After whitening, the base matrix is the identity, so a row with ``n < rank`` cells needs only an
    n-by-n system (the Woodbury identity). This applies to most listeners.
    """
    rank = fixed.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        loss.base(fixed.T @ fixed if gram is None else gram)
    )
    whitening_matrix = eigenvectors / np.sqrt(np.maximum(eigenvalues, loss.reg))
    whitened = fixed @ whitening_matrix
    weights, targets = loss.terms(rows.values)
    base_scales = loss.share(rows.lengths)

    solutions = np.zeros((rows.height, rank))
    for row_indices, cell_indices in rows.stacks(rank):
        vectors = whitened.take(rows.columns[cell_indices], axis=0)
        weighted = vectors * weights[cell_indices, None]
        base_scale = base_scales[row_indices[0]]
        target = targets[cell_indices, None]
        if cell_indices.shape[1] < rank:
            lhs = weighted @ vectors.mT + base_scale * np.eye(cell_indices.shape[1])
            solution = vectors.mT @ solve_batch(lhs, target)
        else:
            lhs = vectors.mT @ weighted + base_scale * np.eye(rank)
            solution = solve_batch(lhs, vectors.mT @ target)
        solutions[row_indices] = solution[:, :, 0]
    return solutions @ whitening_matrix.T
