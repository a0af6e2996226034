import numpy as np
import pytest

from tastegrid.plans import implicit
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import (
    assert_rows,
    collect_user_song_factors,
    stack_factor_rows,
)


@pytest.mark.unbroadcast
def test_solve_songs(spark, data):
    cell_counts = dense.has_cell(data.weights).sum(axis=0)
    expected = zip(
        data.songs, cell_counts, dense.solve_implicit(data.weights.T, data.x)
    )
    assert_rows(implicit.implicit_solve_songs(spark, data.folder), expected)


def test_normal_equations(spark, data):
    regularized_gram = data.x.T @ data.x + 0.8 * np.eye(40)
    expected = []
    for song, column in zip(data.songs, data.weights.T):
        w = column[dense.has_cell(column)]
        x = data.x[dense.has_cell(column)]
        if len(w):
            lhs = regularized_gram + (x.T * w) @ x
            spectral_stats = (np.linalg.cond(lhs), np.linalg.eigvalsh(lhs))
            expected.append((song, len(w), *spectral_stats, (1 + w) @ x))
    assert_rows(implicit.implicit_normal_equations(spark, data.folder), expected)


@pytest.mark.unbroadcast
def test_solve_listeners(spark, data):
    cell_counts = dense.has_cell(data.weights).sum(axis=1)
    expected = zip(data.users, cell_counts, dense.solve_implicit(data.weights, data.y))
    assert_rows(implicit.implicit_solve_listeners(spark, data.folder), expected)


@pytest.mark.unbroadcast
def test_warm_start(spark, data):
    *_, (x, y) = dense.implicit_steps(data.weights, data.x)
    expected = stack_factor_rows(data.users, x, data.songs, y)
    assert_rows(
        implicit.implicit_fit_warm_start(spark, data.folder), expected, tolerance=1e-7
    )


def test_random_start_loss_is_close_to_independent_run(spark, data):
    factors_df = implicit.implicit_fit_random_start(spark, data.folder)
    x, y = collect_user_song_factors(factors_df, data.users, data.songs, 40)
    np.testing.assert_allclose(
        x, dense.solve_implicit(data.weights, y), rtol=1e-6, atol=1e-8
    )
    assert not y[~dense.has_cell(data.weights).any(axis=0)].any()

    *_, reference = dense.implicit_steps(
        data.weights, np.random.default_rng(0).normal(size=x.shape)
    )
    expected = dense.implicit_loss(data.weights, *reference)
    assert dense.implicit_loss(data.weights, x, y) == pytest.approx(expected, rel=0.1)


def test_training_stops_when_loss_converges(spark, data, output):
    expected, previous_loss = [], np.inf
    for iteration, (x, y) in enumerate(
        dense.implicit_steps(data.weights, data.x, 20), 1
    ):
        loss = dense.implicit_loss(data.weights, x, y)
        converged = bool(loss >= 0.99 * previous_loss)
        expected.append(
            (iteration, loss, dense.weighted_error(data.weights, x, y), converged)
        )
        if converged:
            break
        previous_loss = loss
    assert_rows(
        implicit.implicit_fit_to_convergence(spark, data.folder, output), expected
    )
    assert_rows(Store(spark, output).read("users"), zip(data.users, x), tolerance=1e-6)
    assert_rows(Store(spark, output).read("songs"), zip(data.songs, y), tolerance=1e-6)
