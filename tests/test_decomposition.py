import numpy as np
import pytest

from tastegrid.operators.matrix import arrange
from tastegrid.operators.svd import decompose, get_working_width
from tastegrid.plans import decomposition
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import (
    assert_rows,
    collect_factor_matrix,
    collect_rows,
    collect_user_song_factors,
)
from tests.support.odd_tables import copy_tables


def test_singular_values_and_explained_ratios(spark, data):
    values = np.trim_zeros(dense.svd(data.weights)[1])
    explained_ratios = np.cumsum(values**2) / np.nansum(data.weights**2)
    assert_rows(
        decomposition.truncated_svd(spark, data.folder),
        zip(range(1, 41), values, explained_ratios),
    )


def test_approx_singular_values_are_within_five_percent(spark, data):
    components, estimates = zip(
        *sorted(collect_rows(decomposition.approx_svd(spark, data.folder)))
    )
    assert components == tuple(range(1, 41))
    assert list(estimates) == sorted(estimates, reverse=True)
    np.testing.assert_allclose(estimates, dense.svd(data.weights)[1], rtol=0.05)


@pytest.mark.unbroadcast
def test_initial_factors_match_singular_vectors(spark, data, output):
    factors = decomposition.svd_start_vectors(spark, data.folder, output)
    x, y = collect_user_song_factors(factors, data.users, data.songs, 40)
    assert_decomposes(data.weights, x, y)
    assert Store(spark, output).read("songs").count() == len(data.songs)


@pytest.mark.parametrize("count", [1e7, 3e7])
def test_outlier_count_does_not_zero_other_song_factors(
    spark, datasets, tmp_path, count
):
    sample = datasets("sf0.001")
    outlier = (10**12, sample.users[0], sample.songs[0], count)
    data = dense.Dataset(
        copy_tables(sample.folder, tmp_path, play_counts=lambda r: [*r, outlier])
    )
    factors = decomposition.svd_start_vectors(spark, data.folder)
    assert_decomposes(
        data.weights,
        *collect_user_song_factors(factors, data.users, data.songs, 40),
        tolerance=1e-3
    )


def assert_decomposes(weights, x, y, tolerance=1e-5):
    matrix = np.nan_to_num(weights)
    values = dense.svd(weights, x.shape[1])[1]
    np.testing.assert_allclose(x.T @ x, np.diag(values > 0), atol=tolerance)
    np.testing.assert_allclose(np.linalg.norm(y, axis=0), values, rtol=tolerance)
    assert np.all(np.linalg.norm(matrix.T @ x - y, axis=0) <= tolerance * values)
    assert np.all(
        np.linalg.norm(matrix @ y - x * values**2, axis=0) <= tolerance * values**2
    )
    assert not x[~matrix.any(axis=1)].any() and not y[~matrix.any(axis=0)].any()


def make_edge_case_matrices():
    rng = np.random.default_rng(1)
    noise = rng.random((300, 260)) * (rng.random((300, 260)) < 0.05)
    with_outlier = noise.copy()
    with_outlier[0, 0] = 1e6
    return {
        "one huge count": with_outlier,
        "all values equal": np.eye(200),
        "rank two": rng.random((60, 2)) @ rng.random((2, 90)),
        "one cell": np.array([[3.0]]),
        "nearly flat, needing restarts": np.diag(np.linspace(1, 2, 600)),
    }


@pytest.mark.parametrize("name", make_edge_case_matrices())
def test_svd_handles_edge_case_spectra(spark, name):
    weights = make_edge_case_matrices()[name]
    assert_decomposes(weights, *decompose_dense(spark, weights, 5), tolerance=1e-3)


def test_multi_pass_svd_without_broadcast(spark, configured):
    rng = np.random.default_rng(2)
    weights = rng.random((80, 50)) * (rng.random((80, 50)) < 0.2)
    with configured({"spark.tastegrid.broadcastBytes": "0"}):
        assert_decomposes(weights, *decompose_dense(spark, weights, 2))


def decompose_dense(spark, weights, rank):
    rows = [(i, j, value) for (i, j), value in np.ndenumerate(weights) if value]
    cells = create_small_dataframe(
        spark, rows, "user_id bigint, song_id bigint, weight double"
    )
    users, songs = (spark.range(size) for size in weights.shape)
    model = decompose(
        arrange(cells, "weight", users, songs, get_working_width(rank)), rank
    ).as_model()
    return (
        collect_factor_matrix(model.users, list(range(weights.shape[0])), rank),
        collect_factor_matrix(model.songs, list(range(weights.shape[1])), rank),
    )
