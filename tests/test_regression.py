import re
from itertools import repeat
from statistics import multimode
from unittest.mock import patch

import numpy as np
import pytest

from tastegrid.operators import sparse_regression
from tastegrid.operators.linear import (
    PointSummary,
    Subsets,
    build_subset_squared_errors,
    filter_valid_points,
)
from tastegrid.operators.subspace import Subspace
from tastegrid.plans import ingest_sql, regression, regression_sql
from tastegrid.sources.store import Store
from tastegrid.sources.tables import Tables
from tastegrid.streaming.regression import stream_least_squares
from tests.support import dense
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.crashes import Crash, crash_at_commit
from tests.support.odd_tables import copy_tables


def test_training_job(spark, data, output):
    model = regression.regression_train_from_files(spark, data.folder, output)
    typed_rows = data.sql(ingest_sql.TYPED_POINT_LINES).to_pylist()
    points = [row for row in typed_rows if row["status"] == "ok"]
    expected = []
    if points:
        features, labels = (
            np.array([row[c] for row in points]) for c in ("features", "label")
        )
        *_, (iterations, weights, _, _) = dense.gradient_descent(features, labels)
        error = dense.mse(features, labels, weights)
        expected = [
            (i, w, len(points), iterations, error) for i, w in enumerate(weights)
        ]
    assert_rows(model, expected)

    store = Store(spark, output)
    assert_rows(store.read("model"), expected)
    invalid_count = sum(
        row["status"] in ("wrong_width", "not_numeric") for row in typed_rows
    )
    assert store.read("quarantine").count() == invalid_count


@pytest.mark.parametrize(
    ("limit", "iterations", "weights", "error"),
    [
        (1, 1, [1.75, 2.0], 0.656250),
        (2, 2, [2.015165, 2.397748], 0.176902),
        (100, 26, [2.047416, 2.951356], 0.001154),
    ],
)
def test_gradient_descent_matches_mllib(
    spark, tmp_path, limit, iterations, weights, error
):
    input_path = tmp_path / "points.csv"
    input_path.write_text("1,,2\n,1,3\n\n1,1,5\n,,\n")
    model = regression.regression_train_from_files(
        spark, str(tmp_path), text=str(input_path), width=2, iterations=limit
    )
    expected = [(i, weight, 4, iterations, error) for i, weight in enumerate(weights)]
    np.testing.assert_allclose(sorted(collect_rows(model)), expected, atol=1e-6)


def test_diverged_training_returns_empty_model(spark, tmp_path):
    input_path = tmp_path / "points.csv"
    input_path.write_text("1e9,1\n2e9,1\n")
    model = regression.regression_train_from_files(
        spark, str(tmp_path), text=str(input_path), width=1
    )
    assert model.isEmpty()


def test_least_squares_returns_minimum_norm_weights(spark, data):
    assert_rows(
        regression.linear_least_squares(spark, data.folder), dense.least_squares(data)
    )


def in_milliseconds(points):
    return [
        (*row[:3], row[3] and [(row[3][0] or 0) * 1e12, *row[3][1:]]) for row in points
    ]


def with_an_outlier(points):
    return [*points, (10**6, 2, 1.0, [1e13] + [0.0] * 31)]


@pytest.mark.parametrize("change", [in_milliseconds, with_an_outlier])
def test_large_magnitude_feature_does_not_mask_other_features(
    spark, quirky, tmp_path, change
):
    data = dense.Dataset(copy_tables(quirky.folder, tmp_path, labeled_points=change))
    _, features, labels = data.points
    # Features 6 and 7 are identical and of ordinary magnitude, so this scaling preserves the
    # minimum-norm solution.
    scales = np.array([1e12] + [1.0] * 31)
    expected_weights = np.linalg.pinv(features / scales, rcond=1e-12) @ labels / scales
    for job in (regression.linear_least_squares, stream_least_squares):
        _, weights, _, errors = np.array(
            sorted(collect_rows(job(spark, data.folder)))
        ).T
        np.testing.assert_allclose(
            weights * scales, expected_weights * scales, atol=1e-8
        )
        np.testing.assert_allclose(
            errors, dense.mse(features, labels, expected_weights), rtol=1e-9
        )
    assert_cross_validated(spark, data, tolerance=1e-6)


def test_collinear_features_with_different_scales_get_minimum_norm_weights():
    a, b = np.random.default_rng(0).normal(size=(2, 50))
    rows = np.column_stack([1e9 * a, 2e9 * a, b, 1e3 * b, 5e9 * a + b])
    weights = PointSummary(50, np.linalg.qr(rows, mode="r")).solve()
    np.testing.assert_allclose(
        weights, [1, 2, 1 / 1_000_001, 1e3 / 1_000_001], rtol=1e-4
    )


def test_width_is_inferred_from_input_lines(spark, tmp_path, output):
    input_path = tmp_path / "points.csv"
    input_path.write_text("only,two\n1,,2\n,1,3\n\n\n\n\n\n1,1,5\n,,\n")
    model = regression.regression_train_from_files(
        spark, "", output, str(input_path), width=0, iterations=1
    )
    assert_rows(model.select("feature", "weight"), [(0, 1.75), (1, 2.0)])
    quarantine = Store(spark, output).read("quarantine")
    assert_rows(quarantine, [(1, "points.csv", "wrong_width", "only,two")])


def test_predictions_use_saved_model(spark, data, output):
    predictions = regression.regression_train_then_predict(spark, data.folder, output)
    parsed = {
        row["line_id"]: parse_numeric_fields(row["line"])
        for row in data.rows("point_lines")
    }
    width = max(
        multimode(len(row) for row in parsed.values() if len(row) > 1), default=2
    )
    points = {line_id: row for line_id, row in parsed.items() if len(row) == width}
    matrix = np.array(list(points.values())).reshape(-1, width)
    features = matrix[:, :-1]
    labels = matrix[:, -1]
    expected = []
    if points:
        *_, (_, weights, _, _) = dense.gradient_descent(features, labels)
        expected = zip(points, repeat(width), labels, features @ weights)
        saved_model = (
            Store(spark, output)
            .read("model")
            .select("feature", "weight", "width", "mse")
        )
        error = dense.mse(features, labels, weights)
        assert_rows(saved_model, [(i, w, width, error) for i, w in enumerate(weights)])
    assert_rows(predictions, expected)


def parse_numeric_fields(line):
    fields = [field.strip(" \t\r") or "0" for field in line.split(",")]
    is_decimal = re.compile(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII
    ).fullmatch
    is_numeric = all(
        is_decimal(field) and np.isfinite(float(field)) for field in fields
    )
    return [float(field) for field in fields] if is_numeric else []


def test_width_inference_uses_only_numeric_lines_and_prefers_wider_on_tie(
    spark, tmp_path, output
):
    def run(filename, content):
        (tmp_path / filename).write_text(content)
        input_path = str(tmp_path / filename)
        return regression.regression_train_then_predict(
            spark, "", output, input_path, iterations=3
        )

    # The invalid lines here are synthetic test data.
    assert_rows(
        run("tie", "a,b\na,b\n1,1e999\n7\n7\n\n1,2\n1,,2\n"), [(8, 3, 2.0, 2.0)]
    )
    assert Store(spark, output).read("quarantine").count() == 6
    for filename, content in (("words", "a,b\n7\n"), ("diverging", "1e150,1e150\n")):
        assert run(filename, content).isEmpty()
        assert "model" not in Store(spark, output)
    assert "model" in Store(spark, output, version=1)


def test_gradient_descent_resumes_across_two_runs(spark, data, output):
    _, features, labels = data.points
    steps = list(dense.gradient_descent(features, labels))
    expected = [
        (
            t,
            1 if t <= 10 else 2,
            dense.mse(features, labels, w),
            np.linalg.norm(w),
            update_norm,
        )
        for t, w, update_norm, _ in steps
    ]
    assert_rows(regression.linear_descent_resume(spark, data.folder, output), expected)
    model = Store(spark, output).read("model").select("feature", "weight")
    assert_rows(model, enumerate(steps[-1][1]) if steps else [])


def test_gradient_descent_resumes_from_last_checkpoint(spark, quirky, output):
    def run():
        return regression.linear_descent_checkpointed(
            spark, quirky.folder, output, save_every=4
        )

    with crash_at_commit(3), pytest.raises(Crash):
        run()
    steps = dense.gradient_descent(*quirky.points[1:])
    expected = [(t, 1 if t <= 8 else 2, update_norm) for t, _, update_norm, _ in steps]
    assert_rows(run().select("iteration", "run", "move_length"), expected)
    version = Store(spark, output).version
    assert_rows(run().select("iteration", "run", "move_length"), expected)
    assert Store(spark, output).version == version


def test_step_size_sweep(spark, data):
    _, features, labels = data.points

    def compute_expected_row(step_size):
        for iteration, weights, _, converged in dense.gradient_descent(
            features, labels, step_size
        ):
            error = dense.mse(features, labels, weights)
            if not error <= 1e6 * (labels**2).mean():
                return step_size, "diverged", iteration, None
        return step_size, "converged" if converged else "limit", iteration, error

    expected = [
        compute_expected_row(size)
        for size in (0.01, 0.1, 1.0, 3.0, 10.0)
        if len(labels)
    ]
    assert_rows(regression.linear_step_sweep(spark, data.folder), expected)


def test_minibatch_descent_is_deterministic_and_near_full_batch_error(spark, data):
    _, features, labels = data.points
    rows = sorted(collect_rows(regression.linear_minibatch_descent(spark, data.folder)))
    assert rows == sorted(
        collect_rows(regression.linear_minibatch_descent(spark, data.folder))
    )
    if not len(labels):
        assert not rows
        return
    error = dense.mse(features, labels, np.array([row[1] for row in rows]))
    assert [row[2:] for row in rows] == [(len(labels), pytest.approx(error))] * 32
    full_weights = np.zeros(32)
    for iteration in range(1, 101):
        full_weights -= (
            (features @ full_weights - labels) @ features / len(labels) / iteration**0.5
        )
    assert len(labels) < 1_000 or error <= 1.05 * dense.mse(
        features, labels, full_weights
    )


def test_scan_fallback_for_wide_points_matches_summary(spark, quirky, configured):
    points = filter_valid_points(
        Tables(spark, quirky.folder).read("labeled_points"), 32
    ).repartition(3)
    weights = np.linspace(-1, 1, 32)
    samples = Subsets.draws(2, 0.3)
    with configured({"spark.tastegrid.broadcastBytes": "0"}):
        scans = build_subset_squared_errors(points, 32, samples)
    for scan, summary in zip(
        scans, build_subset_squared_errors(points, 32, samples), strict=True
    ):
        assert type(scan) is not type(summary)
        assert scan.points == summary.points
        assert scan.mse(weights) == pytest.approx(summary.mse(weights))
        np.testing.assert_allclose(
            scan.gradient(weights), summary.gradient(weights), atol=1e-12
        )


def test_cross_validation(spark, data):
    assert_cross_validated(spark, data)


def assert_cross_validated(spark, data, tolerance=1e-8):
    points, features, labels = data.points
    folds = np.array([point["point_id"] % 5 for point in points])
    errors = {}
    for reg in (0.0001, 0.001, 0.01, 0.1, 1.0) if points else ():
        weights = [
            dense.ridge(features[folds != f], labels[folds != f], reg) for f in range(5)
        ]
        errors[reg] = (
            (labels - (features * np.array(weights)[folds]).sum(axis=1)) ** 2
        ).mean()
    best_reg = min(errors, key=errors.get, default=None)
    expected = [
        (reg, len(points), error, reg == best_reg) for reg, error in errors.items()
    ]
    assert_rows(
        regression.linear_cross_validation(spark, data.folder), expected, tolerance
    )


@pytest.mark.unbroadcast
def test_fits_one_model_per_song(spark, data):
    points, features, labels = data.points
    expected = []
    for song in {point["song_id"] for point in points} - {None}:
        mask = np.array([point["song_id"] == song for point in points])
        weights = dense.ridge(features[mask], labels[mask], 0.01)
        expected.append(
            (
                song,
                mask.sum(),
                weights,
                dense.mse(features[mask], labels[mask], weights),
            )
        )
    assert_rows(regression.linear_fit_per_song(spark, data.folder), expected)


@pytest.mark.unbroadcast
def test_predictions(spark, data, output):
    predictions = regression.linear_predict(spark, data.folder, output)
    assert_matches_sql(predictions, data, regression_sql.PREDICTIONS)
    assert Store(spark, output).read("predictions").count() == predictions.count()


def test_model_ranking(spark, data):
    ranking = regression.linear_model_comparison(spark, data.folder)
    assert_matches_sql(ranking, data, regression_sql.MODEL_RANKING)


@pytest.mark.unbroadcast
def test_song_count_regression_reaches_near_optimal_loss(spark, data):
    assert_near_optimal_loss(spark, data)


def test_song_count_regression_converges_across_restarts(spark, quirky, monkeypatch):
    monkeypatch.setattr(sparse_regression, "_BLOCK_WIDTH", 10)
    monkeypatch.setattr(sparse_regression, "WORKING_WIDTH", 25)
    with patch.object(
        Subspace, "shrink", autospec=True, side_effect=Subspace.shrink
    ) as shrink_spy:
        assert_near_optimal_loss(spark, quirky)
    assert shrink_spy.called


def assert_near_optimal_loss(spark, data):
    rows = sorted(collect_rows(regression.song_count_regression(spark, data.folder)))
    users_per_song = dense.has_cell(data.counts).sum(axis=0)
    if np.count_nonzero(users_per_song) < 2:
        assert not rows
        return
    target = users_per_song.argmax()
    predictors = [
        column for column in np.flatnonzero(users_per_song) if column != target
    ]
    assert [row[:2] for row in rows] == [
        (data.songs[i], data.songs[target]) for i in predictors
    ]

    features = np.nan_to_num(data.counts[:, predictors])
    labels = np.nan_to_num(data.counts[:, target])

    def compute_loss(weights):
        return dense.mse(features, labels, weights) + 0.01 * weights @ weights

    actual_loss = compute_loss(np.array([row[2] for row in rows]))
    np.testing.assert_allclose([row[3] for row in rows], actual_loss, rtol=1e-8)
    assert actual_loss <= 1.001 * compute_loss(dense.ridge(features, labels, 0.01))
