"""Truncated, uncentred singular value decomposition (SVD) of a sparse matrix.

Uses a block Krylov method (Musco and Musco, NeurIPS 2015), which needs far fewer passes than
subspace iteration when the singular values are clustered. Each new block is built from the
residuals of the current estimates, so the convergence check is based on measured errors.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.operators.matrix import FactorModel, Panel, SparseMatrix
from tastegrid.operators.subspace import Subspace
from tastegrid.runtime.log import log
from tastegrid.runtime.scratch import scratch_scope
from tastegrid.runtime.threads import run_concurrently

# Singular values below this fraction of the largest are treated as zero.
NEGLIGIBLE_THRESHOLD = 1e-6

_BLOCKS_BEFORE_RESTART = 8
_MIN_PASSES = 3
_MAX_PASSES = 200
_NOISE_FLOOR = 1e-15
# Maximum increase in a component's relative residual allowed when zeroing a noisy row.
_ZEROING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Decomposition:
    """Singular ``values`` in descending order, zero-padded, and the ``right`` singular vectors.

    ``energy`` is the squared Frobenius norm, which equals the sum of all squared singular values.
    """

    matrix: SparseMatrix
    values: np.ndarray
    right: Panel
    energy: float

    def as_model(self) -> FactorModel:
        """Return a model with user factors U and song factors V scaled by the singular values."""
        inverse = np.divide(
            1, self.values, out=np.zeros_like(self.values), where=self.values > 0
        )
        user_projection = self.right @ np.diag(inverse)
        return FactorModel(
            self.right @ np.diag(self.values),
            partial(self.matrix.times, user_projection),
        )


def get_working_width(rank: int) -> int:
    """Return the width to use for the matrix layout. The subspace can be four times as wide."""
    return _get_block_width(rank) * _BLOCKS_BEFORE_RESTART // 2


def decompose(
    matrix: SparseMatrix, rank: int, tolerance: float = 1e-6, seed: int = DEFAULT_SEED
) -> Decomposition:
    """Compute the top ``rank`` components, each with ``|A'Av - s^2 v| < tolerance * s^2``."""
    with scratch_scope(matrix.spark) as retain:
        svd = _decompose(matrix, rank, tolerance, seed)
        return replace(svd, right=retain(svd.right.settled))


def _decompose(
    matrix: SparseMatrix, rank: int, tolerance: float, seed: int
) -> Decomposition:
    width = _get_block_width(rank)
    norm_exprs = F.sqrt(F.sum(F.abs("value"))), F.sqrt(F.sum(F.col("value") ** 2))
    column_norms, random_block = run_concurrently(
        matrix.spark,
        [
            partial(matrix.column_panel, *norm_exprs),
            partial(matrix.random_panel, width, seed),
        ],
    )
    song_weights = column_norms @ np.eye(2, 1)
    energy = float(column_norms.gram()[1, 1])
    # Bias the initial block towards high-weight songs. Songs without cells start at exactly zero.
    residuals = random_block.scale_rows(song_weights).settled()
    subspace = Subspace(matrix)
    if not subspace.extend(residuals):
        return Decomposition(
            matrix, np.zeros(rank), song_weights @ np.zeros((1, rank)), energy
        )

    for num_passes in range(1, _MAX_PASSES + 1):
        eigvals, eigvecs = np.linalg.eigh(subspace.projected)
        eigvals = np.maximum(eigvals[::-1], 0.0)
        eigvecs = eigvecs[:, ::-1]
        top_eigvecs = eigvecs[:, :width]
        residuals = (
            subspace.image @ top_eigvecs
            - subspace.basis @ (top_eigvecs * eigvals[:width])
        ).settled()
        residual_norms = np.sqrt(residuals.gram().diagonal()[:rank])
        converged = np.all(
            residual_norms <= tolerance * eigvals[:rank] + _NOISE_FLOOR * eigvals[0]
        )
        if converged and num_passes >= _MIN_PASSES:
            break
        if subspace.size + width > width * _BLOCKS_BEFORE_RESTART:
            subspace.shrink(eigvecs[:, : 2 * width])
            eigvecs = np.eye(subspace.size)
        if not subspace.extend(residuals):
            break
    else:
        raise ArithmeticError(
            f"the decomposition did not converge in {_MAX_PASSES} passes"
        )

    num_components = np.count_nonzero(
        eigvals[:rank] >= NEGLIGIBLE_THRESHOLD**2 * eigvals[0]
    )
    log.info("found %d components in %d passes", num_components, num_passes)
    vectors = subspace.basis @ eigvecs[:, :num_components]
    right = vectors.map_rows(
        partial(_zero_noisy_rows, eigvals[:num_components]), subspace.image @ eigvecs
    )
    padding = np.eye(num_components, rank)
    return Decomposition(
        matrix, np.sqrt(eigvals[:num_components]) @ padding, right @ padding, energy
    )


def _zero_noisy_rows(
    squares: np.ndarray, vectors: np.ndarray, images: np.ndarray
) -> np.ndarray:
    """Zero rows whose norm is small relative to their error, the distance from ``A'Av / s^2``.

    A song that no listener connects to the leading components should have exact zeros. Any noise
    left there would grow within a few training iterations and make the result depend on the seed.
    A huge count can make even a tiny row significant, so a row is only zeroed if the effect on the
    residuals is within tolerance.
    """
    errors = np.linalg.norm(vectors - images[:, : len(squares)] / squares, axis=1)
    sensitivity = 1 + np.linalg.norm(images, axis=1, keepdims=True) / squares
    is_within_tolerance = np.all(
        np.abs(vectors) * sensitivity <= _ZEROING_TOLERANCE, axis=1
    )
    is_noise = is_within_tolerance & (np.linalg.norm(vectors, axis=1) <= 5 * errors)
    return np.where(is_noise[:, None], 0.0, vectors)


def _get_block_width(rank: int) -> int:
    return 2 * rank + 16
