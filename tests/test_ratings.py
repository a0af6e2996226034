import math

import numpy as np
import pytest

from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.factors import uniform_factors
from tastegrid.operators.matching import score_all_pairs
from tastegrid.operators.ratings import Ratings, iterate_rating_model
from tastegrid.plans import ratings, ratings_sql
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_factor_matrix,
    stack_factor_rows,
)


def test_training_job(spark, data, output):
    history = ratings.explicit_train_from_ratings(spark, data.folder, output)
    store, (users, songs, matrix) = Store(spark, output), data.ratings
    dropped_count = store.facts["invalid_rows"] + store.facts["replaced_rows"]
    assert dropped_count == len(data.rows("ratings")) - dense.has_cell(matrix).sum()
    if not users:
        assert history.isEmpty()
        return

    steps = fit_from_seed(spark, data, 10)
    expected = [
        (n, *matrix.shape, *compute_rmse_and_loss(matrix, *xy))
        for n, xy in enumerate(steps, 1)
    ]
    assert_rows(history, expected)
    assert_rows(store.read("history"), expected)
    assert_rows(store.read("users"), zip(users, steps[-1][0]))
    assert_rows(store.read("songs"), zip(songs, steps[-1][1]))
    assert (
        compute_rmse_and_loss(matrix, *steps[-1])[0]
        <= 1.15 * compute_optimal_rmse(matrix, 10) + 0.05
    )


def test_rank_sweep(spark, data):
    matrix, expected = data.ratings[2], []
    for rank in (2, 5, 10, 20) if matrix.size else ():
        rmse, loss = compute_rmse_and_loss(
            matrix, *fit_from_seed(spark, data, rank)[-1]
        )
        assert rmse <= 1.15 * compute_optimal_rmse(matrix, rank) + 0.06
        expected.append((rank, matrix.size, rmse, loss))
    assert_rows(ratings.explicit_rank_sweep(spark, data.folder), expected)


def test_recovers_low_rank_matrix_up_to_regularization_bias(spark):
    users = uniform_factors(spark.range(500), "user", 10, seed=1)
    songs = Catalogue(uniform_factors(spark.range(100), "song", 10, seed=1), 10)
    entries = score_all_pairs(users, songs).toDF("user_id", "song_id", "rating")
    true_ratings = Ratings.from_entries(entries.selectExpr("*", "0 AS rating_id"))
    initial_factors = uniform_factors(true_ratings.users, "user", 10, seed=2)
    *_, fit = iterate_rating_model(
        true_ratings, true_ratings.arranged(10), initial_factors, 10, 1e-9, 3
    )
    assert true_ratings.entries == true_ratings.rated == 50_000

    ids = list(range(500))
    matrix = (
        collect_factor_matrix(users, ids, 10)
        @ collect_factor_matrix(songs.rows, ids[:100], 10).T
    )
    *_, reference = dense.explicit_steps(
        matrix, collect_factor_matrix(initial_factors, ids, 10), iterations=3, reg=1e-9
    )
    assert fit.rmse == pytest.approx(
        compute_rmse_and_loss(matrix, *reference)[0], abs=1e-7
    )
    assert fit.rmse < matrix.std() / 1_000


def fit_from_seed(spark, data, rank):
    users, _, matrix = data.ratings
    initial_factors = uniform_factors(
        create_small_dataframe(spark, zip(users), "id bigint"), "user", rank, 42
    )
    return list(
        dense.explicit_steps(
            np.nan_to_num(matrix), collect_factor_matrix(initial_factors, users, rank)
        )
    )


def compute_rmse_and_loss(matrix, x, y):
    mse = ((np.nan_to_num(matrix) - x @ y.T) ** 2).mean()
    return math.sqrt(mse), mse + 0.01 * (
        (x**2).sum(axis=1).mean() + (y**2).sum(axis=1).mean()
    )


def compute_optimal_rmse(matrix, rank):
    return math.sqrt(
        (np.linalg.svdvals(np.nan_to_num(matrix))[rank:] ** 2).sum() / matrix.size
    )


@pytest.mark.unbroadcast
def test_warm_start(spark, data):
    users, songs, matrix = data.ratings
    initial_factors = data.vectors("user", users, "rating_factors")
    *_, (x, y) = dense.explicit_steps(np.nan_to_num(matrix), initial_factors)
    expected = stack_factor_rows(users, x, songs, y)
    assert_rows(ratings.explicit_fit_warm_start(spark, data.folder), expected)


def test_both_half_steps_use_stored_factors(spark, data):
    users, songs, matrix = data.ratings
    x = dense.solve_ratings(
        np.nan_to_num(matrix), data.vectors("song", songs, "rating_factors")
    )
    y = dense.solve_ratings(
        np.nan_to_num(matrix.T), data.vectors("user", users, "rating_factors")
    )
    assert_rows(
        ratings.explicit_half_steps(spark, data.folder),
        stack_factor_rows(users, x, songs, y),
    )


@pytest.mark.unbroadcast
def test_completion_predicts_exactly_the_missing_entries(spark, data):
    users, songs, matrix = data.ratings
    *_, (x, y) = dense.explicit_steps(
        matrix, data.vectors("user", users, "rating_factors")
    )
    expected = [
        (users[i], songs[j], x[i] @ y[j]) for i, j in np.argwhere(np.isnan(matrix))
    ]
    assert_rows(ratings.rating_completion(spark, data.folder), expected)


@pytest.mark.unbroadcast
def test_reconstruction(spark, data, output):
    predictions = ratings.reconstruct_ratings(spark, data.folder, output)
    assert_matches_sql(predictions, data, ratings_sql.PREDICTED_RATINGS)
    assert Store(spark, output).read("predictions").count() == predictions.count()


def test_reconstruction_error(spark, data):
    errors = ratings.reconstruction_rmse(spark, data.folder)
    assert_matches_sql(errors, data, ratings_sql.RATING_ERRORS)
