"""Jobs for the explicit-feedback model, a low-rank factorisation of the panel's rating matrix.

The matrix covers users and songs with at least one rating. Missing entries are treated as a rating
of 0, except in ``rating_completion``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.kernels.ridge import ObservedLoss
from tastegrid.operators.alternating import fit_factors
from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.factors import OPPOSITE_SIDE, union_sides, uniform_factors
from tastegrid.operators.matching import score_all_pairs
from tastegrid.operators.plays import PAIR_KEY
from tastegrid.operators.ratings import (
    Ratings,
    is_valid_rating,
    iterate_rating_model,
    compute_rating_errors,
    solve_rating_side,
)
from tastegrid.operators.reduction import FACTOR_SCHEMA
from tastegrid.plans.inputs import ITERATIONS, RATING_REG
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.log import log
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.tables import RATING_RANK, Tables


def explicit_train_from_ratings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rank: int = RATING_RANK,
    iterations: int = ITERATIONS,
    reg: float = RATING_REG,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Factorise the rating matrix from seeded random factors and return the RMSE per iteration.

    Writes ``users``, ``songs`` and ``history``. The counts of invalid rows and of rows superseded
    by a later rating are logged and saved as commit metadata.
    """
    raw_df = Tables(spark, folder).read("ratings")
    valid_df = raw_df.where(is_valid_rating())
    ratings, total_count, valid_count = run_concurrently(
        spark, [partial(Ratings.from_entries, raw_df), raw_df.count, valid_df.count]
    )
    dropped_counts = {
        "invalid_rows": total_count - valid_count,
        "replaced_rows": valid_count - ratings.rated,
    }
    log.info("kept %d ratings, ignored %s", ratings.rated, dropped_counts)

    initial_factors = uniform_factors(ratings.users, "user", rank, seed)
    fits = list(
        iterate_rating_model(
            ratings, ratings.arranged(rank), initial_factors, rank, reg, iterations
        )
    )
    shape = (ratings.user_count, ratings.song_count)
    history = create_small_dataframe(
        spark,
        (
            (iteration, *shape, fit.rmse, fit.loss)
            for iteration, fit in enumerate(fits, 1)
        ),
        "iteration int, users bigint, songs bigint, rmse double, loss double",
    )
    empty_df = create_small_dataframe(spark, [], FACTOR_SCHEMA)
    user_factors, song_factors = (
        (fits[-1].model.users, fits[-1].model.songs) if fits else (empty_df, empty_df)
    )
    store = Store(spark, output).put(
        users=user_factors, songs=song_factors, history=history
    )
    store.commit(settings={"rank": rank, "reg": reg, "seed": seed}, **dropped_counts)
    return history


def explicit_fit_warm_start(
    spark: SparkSession,
    folder: str,
    iterations: int = ITERATIONS,
    reg: float = RATING_REG,
) -> DataFrame:
    """Retrain from the stored user factors and return the new user and song factors."""
    tables = Tables(spark, folder)
    ratings = Ratings.from_entries(tables.read("ratings"))
    matrix = ratings.arranged(RATING_RANK)
    initial_factors = tables.rating_factors("user")
    fits = list(
        iterate_rating_model(
            ratings, matrix, initial_factors, RATING_RANK, reg, iterations
        )
    )
    if not fits:
        return create_small_dataframe(
            spark, [], "side string, id bigint, factors array<double>"
        )
    return fits[-1].model.stacked()


def explicit_half_steps(
    spark: SparkSession, folder: str, reg: float = RATING_REG
) -> DataFrame:
    """Run one ALS half-step per side, holding the other side's stored factors fixed."""
    tables = Tables(spark, folder)
    ratings = Ratings.from_entries(tables.read("ratings"))

    def solve(side: str) -> DataFrame:
        fixed_factors = tables.rating_factors(OPPOSITE_SIDE[side])
        return solve_rating_side(ratings, fixed_factors, side, RATING_RANK, reg)

    return union_sides(
        *run_concurrently(spark, [partial(solve, "user"), partial(solve, "song")])
    )


def explicit_rank_sweep(
    spark: SparkSession,
    folder: str,
    ranks: tuple[int, ...] = (2, 5, 10, 20),
    iterations: int = ITERATIONS,
    reg: float = RATING_REG,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the rating model at several ranks to find the point of diminishing returns."""
    ratings = Ratings.from_entries(Tables(spark, folder).read("ratings"))
    matrix = ratings.arranged(max(ranks), fits=len(ranks))

    def evaluate_rank(rank: int) -> tuple[int, int, float, float]:
        initial_factors = uniform_factors(ratings.users, "user", rank, seed)
        *_, final_fit = iterate_rating_model(
            ratings, matrix, initial_factors, rank, reg, iterations
        )
        return rank, ratings.entries, final_fit.rmse, final_fit.loss

    rows = run_concurrently(
        spark, [partial(evaluate_rank, rank) for rank in ranks if ratings.rated]
    )
    return create_small_dataframe(
        spark, rows, "factor_rank int, entries bigint, rmse double, loss double"
    )


def reconstruct_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the predicted rating for every user-song pair in the stored model."""
    tables = Tables(spark, folder)
    catalogue = Catalogue(tables.rating_factors("song"), RATING_RANK)
    predictions = score_all_pairs(tables.rating_factors("user"), catalogue).toDF(
        *PAIR_KEY, "predicted_rating"
    )
    return (
        Store(spark, output).put(predictions=predictions).commit().read("predictions")
    )


def reconstruction_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored rating model's RMSE on the full matrix and on observed entries only."""
    tables = Tables(spark, folder)
    ratings = Ratings.from_entries(tables.read("ratings"))
    user_factors = tables.rating_factors("user")
    song_factors = tables.rating_factors("song")
    errors = compute_rating_errors(ratings, user_factors, song_factors, RATING_RANK)
    return create_small_dataframe(
        spark,
        [(ratings.user_count, ratings.song_count, ratings.rated, *errors)],
        "users bigint, songs bigint, rated bigint, rmse double, rated_rmse double",
    )


def rating_completion(
    spark: SparkSession,
    folder: str,
    iterations: int = ITERATIONS,
    reg: float = RATING_REG,
) -> DataFrame:
    """Predict missing ratings with a model trained on observed entries only."""
    tables = Tables(spark, folder)
    ratings = Ratings.from_entries(tables.read("ratings"))
    matrix = ratings.arranged(RATING_RANK)
    initial_factors = tables.rating_factors("user")
    model = fit_factors(
        matrix, initial_factors, ObservedLoss(reg), RATING_RANK, iterations
    )
    user_factors, rated_pairs = matrix.as_queries(model.users)
    predictions = score_all_pairs(
        user_factors, Catalogue(model.songs, RATING_RANK), rated_pairs
    )
    return predictions.toDF(*PAIR_KEY, "predicted_rating")
