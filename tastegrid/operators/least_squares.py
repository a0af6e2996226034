"""Per-id ridge regression that scales to any number of ids and any number of rows per id."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.kernels.batches import (
    Batches,
    find_id_positions,
    to_array,
    to_batch,
    to_sorted_vectors,
    rebatch,
)
from tastegrid.kernels.equations import (
    PARTIAL_SCHEMA,
    NormalEquations,
    combine_partials,
    build_partials,
    merge,
)
from tastegrid.kernels.ridge import Loss, ObservedLoss
from tastegrid.kernels.sparse import group_cells
from tastegrid.operators.factors import (
    OPPOSITE_SIDE,
    attach_factors,
    gram_matrix,
    group_batch_by_id,
)
from tastegrid.runtime.limits import Limits

SOLVED_SCHEMA = "id bigint, cells bigint, factors array<double>"


def map_normal_equations(
    df: DataFrame,
    loss: Loss,
    rank: int,
    finalize: Callable[[NormalEquations], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Aggregate ``id, value, factors`` rows into per-id normal equations and apply ``finalize``.

    No task materializes all rows for an id: it sums at most about one partial aggregate per
    upstream task.
    """
    return _reduce_partials(
        _compute_partials(df, loss, rank), loss, rank, finalize, schema
    )


def solve_side(
    cells: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    loss: Loss,
    rank: int,
    gram: np.ndarray | None = None,
) -> DataFrame:
    """Run one ALS half-step, returning ``id, cells, factors`` for each ``side`` id with cells.

    ``fixed_factors`` holds all factor vectors of the opposite side. Pass its ``gram`` matrix if
    already computed. If the vectors are small enough to broadcast, only the cells are shuffled.
    """
    gram = gram_matrix(fixed_factors, rank) if gram is None else gram
    if fixed_factors.count() <= Limits.of(cells.sparkSession).broadcast_rows(rank):
        return _solve_with_broadcast(cells, fixed_factors, side, loss, gram)
    return solve_partials(
        _compute_partials(attach_factors(cells, fixed_factors, side), loss, rank),
        loss,
        gram,
    )


def solve_partials(partials: DataFrame, loss: Loss, gram: np.ndarray) -> DataFrame:
    """Compute ``id, cells, factors`` from partial aggregates and the fixed side's Gram matrix."""
    return _reduce_partials(
        partials, loss, len(gram), partial(_solve_batch, loss, gram), SOLVED_SCHEMA
    )


def describe_systems(
    cells: DataFrame, fixed_factors: DataFrame, side: str, loss: Loss, rank: int
) -> DataFrame:
    """Return the eigenvalues and right-hand side of each system ``solve_side`` would solve."""
    gram = gram_matrix(fixed_factors, rank)

    def describe_batch(found: NormalEquations) -> pa.RecordBatch:
        eigenvalues = np.linalg.eigvalsh(found.systems(loss, gram))
        return to_batch(
            id=found.ids,
            cells=found.cells,
            condition_number=eigenvalues[:, -1] / eigenvalues[:, 0],
            eigenvalues=eigenvalues,
            right_hand_side=found.right,
        )

    schema = (
        "id bigint, cells bigint, condition_number double, eigenvalues array<double>,"
        " right_hand_side array<double>"
    )
    return map_normal_equations(
        attach_factors(cells, fixed_factors, side), loss, rank, describe_batch, schema
    )


def fit_ridge_per_group(
    points: DataFrame, group_col: str, width: int, reg: float
) -> DataFrame:
    """Fit weights for each ``group_col`` value, minimising mean squared error plus ``reg |w|^2``.

    Returns the group key, its number of ``points``, the ``weights`` and their ``mse``.
    """
    loss = ObservedLoss(reg)

    def fit_batch(found: NormalEquations) -> pa.RecordBatch:
        weights = found.solve(loss, np.zeros((width, width)))
        error_terms = (found.left @ weights[:, :, None])[:, :, 0] - 2 * found.right
        mse = (
            np.maximum(found.squares + (weights * error_terms).sum(axis=1), 0.0)
            / found.cells
        )
        return to_batch(id=found.ids, points=found.cells, weights=weights, mse=mse)

    training_df = points.select(group_col, "label", "features").toDF(
        "id", "value", "factors"
    )
    schema = "id bigint, points bigint, weights array<double>, mse double"
    return map_normal_equations(
        training_df, loss, width, fit_batch, schema
    ).withColumnRenamed("id", group_col)


def _solve_batch(
    loss: Loss, gram: np.ndarray, found: NormalEquations
) -> pa.RecordBatch:
    return to_batch(id=found.ids, cells=found.cells, factors=found.solve(loss, gram))


def _solve_with_broadcast(
    cells: DataFrame, fixed_factors: DataFrame, side: str, loss: Loss, gram: np.ndarray
) -> DataFrame:
    rank = len(gram)
    ids, vectors = to_sorted_vectors(
        fixed_factors.select("id", "factors").toArrow(), rank
    )
    # Append a row of zeros as the default for ids that have no factor vector.
    broadcast_factors = cells.sparkSession.sparkContext.broadcast(
        (ids, np.vstack([vectors, np.zeros(rank)]))
    )

    def build_batch_partials(batch: pa.RecordBatch) -> pa.RecordBatch:
        fixed_ids, padded_vectors = broadcast_factors.value
        side_ids, opposite_ids, values = map(to_array, batch.columns)
        positions = find_id_positions(fixed_ids, opposite_ids, missing=len(fixed_ids))
        return build_partials(
            *group_cells(side_ids, positions, values), padded_vectors, loss
        )

    def solve_partition(batches: Batches) -> Batches:
        for found in merge(map(build_batch_partials, rebatch(batches)), rank, loss):
            yield _solve_batch(loss, gram, found)

    keyed_cells = cells.selectExpr(
        f"{side}_id AS id", f"{OPPOSITE_SIDE[side]}_id", "value"
    )
    return (
        keyed_cells.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(solve_partition, SOLVED_SCHEMA)
    )


def _compute_partials(df: DataFrame, loss: Loss, rank: int) -> DataFrame:
    def aggregate_partition(batches: Batches) -> Batches:
        partials = (
            build_partials(*group_batch_by_id(batch, rank), loss)
            for batch in rebatch(batches)
        )
        return combine_partials(partials, rank, loss)

    return df.select("id", "value", "factors").mapInArrow(
        aggregate_partition, PARTIAL_SCHEMA
    )


def _reduce_partials(
    partials: DataFrame,
    loss: Loss,
    rank: int,
    finalize: Callable[[NormalEquations], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def finalize_partition(batches: Batches) -> Batches:
        return map(finalize, merge(batches, rank, loss))

    return (
        partials.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(finalize_partition, schema)
    )
