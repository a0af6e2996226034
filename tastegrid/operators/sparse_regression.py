"""Ridge regression with one feature per song, where the normal equations are too large to form."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.operators.errors import sum_or_zero
from tastegrid.operators.matrix import Panel, SparseMatrix
from tastegrid.operators.subspace import Subspace
from tastegrid.runtime.threads import run_concurrently

# Panel width used to size the matrix layout. The subspace needs up to four times as many columns.
WORKING_WIDTH = 512

_BLOCK_WIDTH = 64
_MAX_PASSES = 1_000


def fit_sparse_ridge(
    features: SparseMatrix,
    labels: DataFrame,
    reg: float,
    tolerance: float = 1e-3,
    seed: int = DEFAULT_SEED,
) -> tuple[Panel, float]:
    """Minimise the mean ``(label - w.x)^2 + reg |w|^2`` over all users; return weights and loss.

    ``labels`` has columns ``id, label``; missing users default to 0. The gradient is randomly split
    into a block of search directions, which needs several times fewer passes than conjugate
    gradients. The final loss is guaranteed to be within relative ``tolerance`` of the optimum,
    because the optimality gap is bounded in terms of the squared gradient norm and the L2 penalty.
    """
    label_vectors = labels.select("id", F.array("label").alias("factors"))
    num_samples, (label_sum_sq,), rhs, preconditioner = run_concurrently(
        labels.sparkSession,
        [
            features.users.count,
            labels.agg(sum_or_zero(F.col("label") ** 2)).first,
            lambda: features.transposed_times(label_vectors, 1),
            lambda: features.column_panel((1.0 + F.sum(F.col("value") ** 2)) ** -0.5),
        ],
    )
    penalty = reg * num_samples
    # The first column is the actual right-hand side; the others only enlarge the search subspace.
    random_rhs = features.random_panel(_BLOCK_WIDTH - 1, seed).scale_rows(rhs)
    residuals = targets = rhs.beside(random_rhs).settled()
    weights = rhs @ np.zeros((1, 1))
    subspace = Subspace(features)

    def compute_residual(
        target: np.ndarray, image: np.ndarray, block_weights: np.ndarray
    ) -> np.ndarray:
        return target - image - penalty * block_weights

    for _ in range(_MAX_PASSES):
        if not (
            subspace.extend(residuals.scale_rows(preconditioner))
            or subspace.extend(residuals)
        ):
            break
        projected_targets = subspace.basis.inner(targets)
        system = subspace.projected + penalty * np.eye(subspace.size)
        solution = np.linalg.solve(system, projected_targets)
        block_weights = subspace.basis @ solution
        residuals = targets.map_rows(
            compute_residual, subspace.image @ solution, block_weights
        ).settled()
        weights = block_weights.map_rows(lambda rows: rows[:, :1])
        loss = label_sum_sq - projected_targets[:, 0] @ solution[:, 0]
        gap_bound = residuals.gram()[0, 0] / penalty
        if gap_bound <= tolerance * (loss - gap_bound):
            break
        if subspace.size + _BLOCK_WIDTH > 2 * WORKING_WIDTH:
            subspace.shrink(np.linalg.qr(solution).Q)
    else:
        raise ArithmeticError(
            f"the regression did not converge in {_MAX_PASSES} passes"
        )
    # Recompute the loss: the running value is a difference of large sums, prone to cancellation.
    return weights, _compute_total_loss(features, labels, weights, penalty) / max(
        num_samples, 1
    )


def _compute_total_loss(
    features: SparseMatrix, labels: DataFrame, weights: Panel, penalty: float
) -> float:
    predictions = (
        features.times(weights).join(labels, "id", "left").fillna(0.0, "label")
    )
    (sse,) = predictions.agg(
        sum_or_zero((F.col("label") - F.col("factors")[0]) ** 2)
    ).first()
    return float(sse + penalty * weights.gram()[0, 0])
