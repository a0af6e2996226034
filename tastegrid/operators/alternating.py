"""Alternating least squares (ALS) with a separate linear system for each user and song.

``ImplicitLoss`` gives the implicit-feedback model, and ``ObservedLoss`` gives rating matrix
completion. Each iteration solves exactly for all song factors and then all user factors, so only
the user factors need initial values. MLlib's ALS is not a substitute: it does not accept initial
factors, uses single precision, and scales the implicit regularisation by each id's cell count.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from tastegrid.kernels.ridge import ImplicitLoss, Loss
from tastegrid.operators.factors import filter_by_ids
from tastegrid.operators.lookups import look_up
from tastegrid.operators.matrix import FactorModel, Fit, Panel, SparseMatrix, arrange
from tastegrid.runtime.scratch import materialize


def fit_factors(
    matrix: SparseMatrix,
    initial_factors: DataFrame,
    loss: Loss,
    rank: int,
    iterations: int,
) -> FactorModel:
    """Train a model for ``iterations`` iterations, starting from the given user factors."""
    validate_iterations(iterations)
    songs = matrix.solve_songs(initial_factors, loss, rank)
    for _ in range(iterations - 1):
        songs = matrix.advance(songs, loss)
    return _build_model(matrix, songs, loss)


def iterate_factors(
    matrix: SparseMatrix,
    initial_factors: DataFrame,
    loss: ImplicitLoss,
    rank: int,
    iterations: int,
    save: Callable[[Panel, DataFrame], None] | None = None,
) -> Iterator[tuple[FactorModel, Fit]]:
    """Yield the model and its fit metrics after each iteration. Stop iterating to end training.

    Evaluation needs no extra pass: the pass that starts an iteration evaluates the previous one.
    It also passes the song and user factors to ``save``, so they are not recomputed for saving.
    """
    validate_iterations(iterations)
    songs = matrix.solve_songs(initial_factors, loss, rank)
    for remaining in reversed(range(iterations)):
        save_users = save and partial(save, songs)
        fit, next_songs = matrix.measure_and_advance(
            songs, loss, save_users, is_last=not remaining
        )
        yield _build_model(matrix, songs, loss), fit
        songs = next_songs


def fold_in_users(
    cells: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    factors: DataFrame,
    loss: Loss,
    rank: int,
) -> DataFrame:
    """Compute ``id, cells, factors`` for ``users``, holding the ``factors`` of all ``songs`` fixed.

    ``cells`` must include every cell for those users, each with its ``weight``.
    """
    matrix = arrange(cells, "weight", users, songs, rank)
    return matrix.solve_users(matrix.panel(factors, rank), loss)


def fold_in_new_ids(
    cells: DataFrame,
    ids: tuple[DataFrame, DataFrame],
    known: tuple[DataFrame, DataFrame],
    loss: Loss,
    rank: int,
) -> tuple[DataFrame, DataFrame]:
    """Return user and song factor tables for exactly ``ids``, folding in any not in ``known``.

    Known factors are unchanged. New songs are solved against the known users, then new users
    against all songs. ``cells`` holds the weighted cells between the ids; only those involving a
    new id are used to build the matrices.
    """

    def split_known_and_new(
        side: int, key: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        requested_ids = ids[side].toDF("id")
        factors = known[side].select("id", "factors")
        new_ids = materialize(requested_ids.join(factors, "id", "left_anti").toDF(key))
        new_id_cells = look_up(cells, new_ids, key, "left_semi", size=new_ids.count())
        return filter_by_ids(factors, requested_ids), new_ids, new_id_cells

    users, new_users, new_user_cells = split_known_and_new(0, "user_id")
    songs, new_songs, new_song_cells = split_known_and_new(1, "song_id")
    if not new_songs.isEmpty():
        matrix = arrange(new_song_cells, "weight", ids[0], new_songs, rank)
        songs = songs.union(matrix.solve_songs(users, loss, rank).to_frame())
    new_user_factors = fold_in_users(
        new_user_cells, new_users, ids[1], songs, loss, rank
    )
    return users.union(new_user_factors.select("id", "factors")), songs


def validate_iterations(iterations: int) -> None:
    """Require at least one iteration, since there would otherwise be no song factors."""
    if iterations < 1:
        raise ValueError("training needs at least one iteration")


def _build_model(matrix: SparseMatrix, songs: Panel, loss: Loss) -> FactorModel:
    return FactorModel(songs, partial(matrix.solve_users, songs, loss))
