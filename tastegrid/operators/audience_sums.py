"""Per-song sufficient statistics for solving song factors without rescanning their cells.

For a song's cells with counts r and user factors x, these are sum(x), sum(r x) and sum(r x x').
They are independent of alpha, and a cell can be retracted by adding it with a negated count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_batch
from tastegrid.kernels.equations import NormalEquations
from tastegrid.kernels.ridge import ImplicitLoss, Loss, solve_batch
from tastegrid.operators.factors import map_factors
from tastegrid.operators.least_squares import map_normal_equations
from tastegrid.operators.reduction import FACTOR_SCHEMA


class _SignedCountLoss(Loss):
    """With 1 appended to each x, gives sum(r x) and sum(r x x') on the LHS, sum(x) on the RHS."""

    def terms(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values, np.sign(values)


def get_sums_width(rank: int) -> int:
    """Return the length of a song's packed vector of sums."""
    return 2 * rank + rank * (rank + 1) // 2


def compute_audience_sums(df: DataFrame, rank: int) -> DataFrame:
    """Aggregate ``attach_factors`` output on signed counts into a factor table of per-id sums."""
    rows, columns = np.triu_indices(rank)

    def pack(eqs: NormalEquations) -> pa.RecordBatch:
        sums = eqs.right[:, :rank], eqs.left[:, rank, :rank], eqs.left[:, rows, columns]
        return to_batch(id=eqs.ids, factors=np.hstack(sums))

    augmented = df.withColumn("factors", F.array_append("factors", 1.0))
    return map_normal_equations(
        augmented, _SignedCountLoss(reg=1.0), rank + 1, pack, FACTOR_SCHEMA
    )


def solve_from_sums(
    sums: DataFrame, user_gram: np.ndarray, alpha: float, loss: ImplicitLoss
) -> DataFrame:
    """Solve for each song's factors from its sums and the Gram matrix of all user factors."""
    rank = len(user_gram)
    rows, columns = np.triu_indices(rank)

    def solve(packed: np.ndarray) -> np.ndarray:
        sum_x, sum_rx, sum_rxx = np.split(packed, [rank, 2 * rank], axis=1)
        lhs = np.empty((len(packed), rank, rank))
        lhs[:, rows, columns] = lhs[:, columns, rows] = alpha * sum_rxx
        rhs = sum_x + alpha * sum_rx
        return solve_batch(lhs + loss.base(user_gram), rhs[:, :, None])[:, :, 0]

    return map_factors(sums, solve, get_sums_width(rank))
