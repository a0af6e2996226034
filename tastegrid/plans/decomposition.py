"""Jobs that compute the singular value decomposition (SVD) of the weighted play matrix."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.factors import union_sides
from tastegrid.operators.svd import decompose, get_working_width
from tastegrid.plans.inputs import build_weight_matrix
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tastegrid.sources.tables import PLAY_RANK, Tables


def truncated_svd(spark: SparkSession, folder: str, rank: int = PLAY_RANK) -> DataFrame:
    """Return the top singular values and the cumulative share of squared weights they explain."""
    matrix, _ = build_weight_matrix(Tables(spark, folder), get_working_width(rank))
    svd = decompose(matrix, rank)
    singular_values = svd.values[svd.values > 0]
    explained_shares = np.minimum(np.cumsum(singular_values**2) / svd.energy, 1.0)
    return create_small_dataframe(
        spark,
        zip(range(1, rank + 1), singular_values, explained_shares),
        "component int, singular_value double, explained_share double",
    )


def approx_svd(
    spark: SparkSession,
    folder: str,
    rank: int = PLAY_RANK,
    relative_error: float = 0.05,
) -> DataFrame:
    """Estimate the top singular values in about half the passes of the exact computation."""
    matrix, _ = build_weight_matrix(Tables(spark, folder), get_working_width(rank))
    # The tolerance applies to squared values, whose relative error is twice as large.
    svd = decompose(matrix, rank, tolerance=2 * relative_error)
    return create_small_dataframe(
        spark, enumerate(svd.values, 1), "component int, singular_value double"
    )


def svd_start_vectors(
    spark: SparkSession, folder: str, output: str | None = None, rank: int = PLAY_RANK
) -> DataFrame:
    """Save the SVD as a model: ``users`` is U, and ``songs`` is V scaled by the singular values."""
    matrix, _ = build_weight_matrix(Tables(spark, folder), get_working_width(rank))
    svd = decompose(matrix, rank)
    model = svd.as_model()
    store = Store(spark, output).put(users=model.users, songs=model.songs)
    store.commit(singular_values=svd.values.tolist())
    return union_sides(store.read("users"), store.read("songs"))
