from itertools import product

import numpy as np
import pytest

from tastegrid.plans import tuning
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import assert_rows, cells_of, collect_rows


def test_svd_vs_random_initialization(spark, data):
    result = tuning.implicit_start_comparison(spark, data.folder)
    weights = data.weights
    if not dense.has_cell(weights).any():
        assert result.isEmpty()
        return
    expected = [
        (
            iteration,
            dense.implicit_loss(weights, x, y),
            dense.weighted_error(weights, x, y),
        )
        for iteration, (x, y) in enumerate(
            dense.implicit_steps(weights, dense.svd(weights)[0]), 1
        )
    ]
    assert_rows(
        result.select("iteration", "svd_loss", "svd_error"), expected, tolerance=1e-5
    )

    losses = [
        loss
        for _, loss in sorted(collect_rows(result.select("iteration", "random_loss")))
    ]
    *_, reference_factors = dense.implicit_steps(
        weights, np.random.default_rng(0).normal(size=data.x.shape)
    )
    assert losses == sorted(losses, reverse=True)
    assert losses[-1] == pytest.approx(
        dense.implicit_loss(weights, *reference_factors), rel=0.1
    )


def test_grid_search(spark, data):
    is_new = ~dense.has_cell(data.counts)
    validation = np.where(is_new, data.matrix(data.feed), np.nan) * dense.alpha(
        data.counts
    )
    rows = []
    for rank, reg in product((10, 40), (0.8, 8.0, 80.0)):
        *_, (x, y) = dense.implicit_steps(data.weights, data.x[:, :rank], reg=reg)
        errors = (
            dense.weighted_error(data.weights, x, y),
            dense.weighted_error(validation, x, y),
        )
        rows.append((rank, reg, *errors))
    best_row = min(rows, key=lambda row: row[-1])
    expected = [(*row, row is best_row) for row in rows]
    assert_rows(tuning.implicit_grid_search(spark, data.folder), expected)


def test_cross_validation_matches_dense_reference_on_saved_folds(spark, data, output):
    result = tuning.implicit_cross_validation(spark, data.folder, output)
    assert_cross_validated(result, Store(spark, output), data, count=5, iterations=5)


def test_cross_validation_without_broadcast(spark, quirky, configured, output):
    with configured({"spark.tastegrid.broadcastBytes": "0"}):
        result = tuning.implicit_cross_validation(
            spark, quirky.folder, output, folds=2, iterations=2
        )
    assert_cross_validated(result, Store(spark, output), quirky, count=2, iterations=2)


def assert_cross_validated(result, store, data, count, iterations):
    folds = data.matrix(cells_of(store.read("folds"), "fold"))
    assert np.array_equal(dense.has_cell(folds), dense.has_cell(data.weights))
    num_cells = dense.has_cell(folds).sum()
    expected = []
    for fold in range(1, count + 1):
        fold_size = num_cells // count + (fold <= num_cells % count)
        assert (folds == fold).sum() == fold_size
        train = np.where(folds == fold, np.nan, data.weights)
        validation = np.where(folds == fold, data.weights, np.nan)
        *_, (x, y) = dense.implicit_steps(train, data.x, iterations)
        errors = (
            dense.weighted_error(train, x, y),
            dense.weighted_error(validation, x, y),
        )
        expected.append((fold, num_cells - fold_size, fold_size, *errors))
    assert_rows(result, expected)
