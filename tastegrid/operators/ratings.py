"""The rating matrix and its factorisation, treating missing entries as ratings of 0."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numbers import is_finite
from tastegrid.operators.alternating import validate_iterations
from tastegrid.operators.errors import sum_or_zero
from tastegrid.operators.factors import (
    gram_matrix,
    map_factors,
    multiply_factors,
    filter_by_ids,
    with_scores,
)
from tastegrid.operators.matrix import FactorModel, SparseMatrix, arrange
from tastegrid.operators.plays import PAIR_KEY
from tastegrid.runtime.scratch import materialize
from tastegrid.runtime.threads import run_concurrently


def is_valid_rating() -> Column:
    """Return a predicate matching rows with non-null ids and a finite rating."""
    return (
        F.col("user_id").isNotNull()
        & F.col("song_id").isNotNull()
        & is_finite(F.col("rating"))
    )


@dataclass(frozen=True)
class Ratings:
    """The latest rating for each pair, covering the users and songs with at least one rating."""

    cells: DataFrame
    users: DataFrame
    songs: DataFrame
    user_count: int
    song_count: int
    rated: int
    sum_of_squares: float

    @classmethod
    def from_entries(cls, entries: DataFrame) -> Self:
        """Deduplicate by pair, keeping the valid ``rating`` with the highest ``rating_id``."""
        latest = F.max_by("rating", "rating_id").alias("rating")
        cells = materialize(
            entries.where(is_valid_rating()).groupBy(PAIR_KEY).agg(latest)
        )

        def get_distinct_ids(col_name: str) -> tuple[DataFrame, int]:
            ids = materialize(cells.select(col_name).distinct())
            return ids, ids.count()

        totals = cells.agg(F.count("*"), sum_or_zero(F.col("rating") ** 2))
        (users, user_count), (songs, song_count), (rating_count, sum_of_squares) = (
            run_concurrently(
                entries.sparkSession,
                [
                    partial(get_distinct_ids, "user_id"),
                    partial(get_distinct_ids, "song_id"),
                    totals.first,
                ],
            )
        )
        return cls(
            cells, users, songs, user_count, song_count, rating_count, sum_of_squares
        )

    @property
    def entries(self) -> int:
        return self.user_count * self.song_count

    def arranged(self, rank: int, fits: int = 1) -> SparseMatrix:
        """Build a matrix layout sized for ``fits`` concurrent fits with rank up to ``rank``."""
        return arrange(self.cells, "rating", self.users, self.songs, rank, fits)


class RatingFit(NamedTuple):
    """A rating model with its RMSE and loss, both computed over all entries."""

    model: FactorModel
    rmse: float
    loss: float


def solve_rating_side(
    ratings: Ratings, fixed: DataFrame, side: str, rank: int, reg: float
) -> DataFrame:
    """Run one ALS half-step: solve for ``side`` given the opposite side's ``fixed`` factors."""
    fixed_ids, count = {
        "user": (ratings.songs, ratings.song_count),
        "song": (ratings.users, ratings.user_count),
    }[side]
    inverse = _invert_regularised_gram(
        gram_matrix(filter_by_ids(fixed, fixed_ids), rank), reg * max(count, 1)
    )
    cells = ratings.cells.withColumnRenamed("rating", "value")
    return map_factors(
        multiply_factors(cells, fixed, side, rank), lambda x: x @ inverse, rank
    )


def iterate_rating_model(
    ratings: Ratings,
    matrix: SparseMatrix,
    start: DataFrame,
    rank: int,
    reg: float,
    iterations: int,
) -> Iterator[RatingFit]:
    """Run ALS, solving for songs and then users, and yield the fit after each iteration.

    Minimises the mean of ``(rating - x.y)^2 + reg (|x|^2 + |y|^2)``. All ids on a side share one
    system matrix, so the user factors are the rating matrix times a panel. One pass per iteration
    computes their product with the rating matrix, which also gives their Gram matrix and the error.
    Yields nothing if there are no ratings.
    """
    validate_iterations(iterations)
    if not ratings.rated:
        return
    # Unless materialized, initial factors generated in Python need a second worker in every task.
    start = materialize(filter_by_ids(start, matrix.users))
    user_gram, song_rhs = run_concurrently(
        start.sparkSession,
        [
            partial(gram_matrix, start, rank),
            partial(matrix.transposed_times, start, rank),
        ],
    )
    for _ in range(iterations):
        songs = song_rhs @ _invert_regularised_gram(user_gram, reg * ratings.user_count)
        song_gram = songs.gram()
        user_projection = songs @ _invert_regularised_gram(
            song_gram, reg * ratings.song_count
        )
        song_rhs = matrix.there_and_back(user_projection)
        user_gram = user_projection.inner(song_rhs)

        cross_term = songs.inner(song_rhs).trace()
        squared_error = (
            ratings.sum_of_squares - 2 * cross_term + (user_gram * song_gram).sum()
        )
        mse = max(squared_error, 0.0) / ratings.entries
        l2_term = (
            user_gram.trace() / ratings.user_count
            + song_gram.trace() / ratings.song_count
        )
        model = FactorModel(songs, partial(matrix.times, user_projection))
        yield RatingFit(model, math.sqrt(mse), float(mse + reg * l2_term))


def compute_rating_errors(
    ratings: Ratings, users: DataFrame, songs: DataFrame, rank: int
) -> tuple[float | None, float | None]:
    """Return the RMSE over all entries and over rated entries; both are None without ratings.

    The error on missing entries is derived from the two Gram matrices, without enumerating them.
    """
    if not ratings.rated:
        return None, None
    score = F.col("score")
    sums = with_scores(ratings.cells, users, songs, rank).agg(
        F.sum((F.col("rating") - score) ** 2), F.sum(score**2)
    )
    (rated_sse, rated_score_sum_sq), user_gram, song_gram = run_concurrently(
        users.sparkSession,
        [
            sums.first,
            partial(gram_matrix, filter_by_ids(users, ratings.users), rank),
            partial(gram_matrix, filter_by_ids(songs, ratings.songs), rank),
        ],
    )
    is_fully_rated = ratings.rated == ratings.entries
    unrated_sse = (
        0.0
        if is_fully_rated
        else max((user_gram * song_gram).sum() - rated_score_sum_sq, 0.0)
    )
    overall_mse = (rated_sse + unrated_sse) / ratings.entries
    return math.sqrt(overall_mse), math.sqrt(rated_sse / ratings.rated)


def _invert_regularised_gram(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.inv(gram + penalty * np.eye(len(gram)))
