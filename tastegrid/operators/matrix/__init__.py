"""A sparse user-by-song matrix, with storage layouts suited to iterative factorisation."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.matrix.base import FactorModel, Fit, SparseMatrix
from tastegrid.operators.matrix.histories import HistoryMatrix
from tastegrid.operators.matrix.joined import JoinedMatrix
from tastegrid.operators.matrix.panels import Panel
from tastegrid.runtime.limits import Limits
from tastegrid.runtime.threads import run_concurrently

__all__ = ["FactorModel", "Fit", "Panel", "SparseMatrix", "arrange", "narrowed"]


def arrange(
    cells: DataFrame,
    value: str,
    users: DataFrame,
    songs: DataFrame,
    width: int,
    fits: int = 1,
) -> SparseMatrix:
    """Build a matrix from the ``value`` column of ``cells``, for song vectors of length ``width``.

    ``users`` and ``songs`` are single-column tables of all ids. Every cell's song must be in
    ``songs``, while cells of unknown users are dropped. A ``fold`` column is preserved so that a
    fold can be held out later. If several ``fits`` will run concurrently, each gets fewer, larger
    tasks to reduce shuffle volume.

    Users are always distributed. If the song vectors fit the broadcast limit, a pass needs no join;
    otherwise both sides are DataFrames and passes join them to the cells.
    """
    fold = F.col("fold") if "fold" in cells.columns else F.lit(1)
    cells = cells.select(
        "user_id", "song_id", F.col(value).alias("value"), fold.alias("fold")
    )
    users = users.toDF("id")
    songs = songs.toDF("id")
    limits = Limits.of(cells.sparkSession)
    user_count, song_count = run_concurrently(
        cells.sparkSession, [users.count, songs.count]
    )
    if song_count <= limits.broadcast_rows(width):
        matrix = HistoryMatrix.build(cells, users, songs, limits.tasks(user_count))
        return replace(matrix, tasks=limits.tasks(user_count, fits))
    return JoinedMatrix.build(cells, users, songs)


def narrowed(matrix: SparseMatrix, width: int) -> SparseMatrix:
    """Switch ``matrix`` to the broadcast layout if its song vectors fit at a smaller ``width``."""
    limits = Limits.of(matrix.spark)
    if not isinstance(
        matrix, JoinedMatrix
    ) or matrix.songs.count() > limits.broadcast_rows(width):
        return matrix
    rebuilt = arrange(matrix.stored, "value", matrix.users, matrix.songs, width)
    return replace(rebuilt, scale=matrix.scale, held_out=matrix.held_out)
