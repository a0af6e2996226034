import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels import equations
from tastegrid.kernels.batches import lengths_to_offsets, to_matrix
from tastegrid.kernels.ranking import Matches, find_top_k_matches
from tastegrid.kernels.ridge import ImplicitLoss, ObservedLoss, solve_rows, solve_batch
from tastegrid.kernels.shortlists import Shortlists
from tastegrid.kernels.sparse import SparseRows
from tests.support import dense

hypothesis_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


def to_sparse_rows(matrix):
    present = dense.has_cell(matrix)
    return SparseRows(
        lengths_to_offsets(present.sum(axis=1)), np.nonzero(present)[1], matrix[present]
    )


def random_cells(rng, height, width):
    """Return a random matrix with row densities from 0 to 1 and NaN for missing cells."""
    present = rng.random((height, width)) < np.linspace(0, 1, height)[:, None]
    return np.where(present, rng.exponential(20, (height, width)), np.nan)


def test_single_als_iteration_matches_hand_computed_factors():
    weights = np.array(
        [[1, 0.5, np.nan], [np.nan, 1.5, np.nan], [0.5, np.nan, 3.5], [np.nan] * 3]
    )
    initial_factors = np.array([[1.0, 0], [0, 1], [1, 1], [2, 1]])
    loss = ImplicitLoss(0.8)
    song_factors = solve_rows(to_sparse_rows(weights.T), initial_factors, loss)
    user_factors = solve_rows(to_sparse_rows(weights), song_factors, loss)
    expected_songs = [[0.418089, 0.008532], [0.015157, 0.463119], [0.109290, 0.519126]]
    expected_users = [
        [0.708912, 0.473640],
        [-0.018546, 0.721926],
        [0.771812, 0.961823],
        [0, 0],
    ]
    np.testing.assert_allclose(song_factors, expected_songs, atol=1e-6)
    np.testing.assert_allclose(user_factors, expected_users, atol=1e-6)


@hypothesis_settings
@given(rng_strategy, st.integers(1, 12))
def test_implicit_solution_has_zero_gradient(rng, rank):
    weights = random_cells(rng, 15, 20)
    fixed_factors = rng.normal(size=(20, rank))
    solution = solve_rows(to_sparse_rows(weights), fixed_factors, ImplicitLoss(0.8))
    residuals = (1 + np.nan_to_num(weights)) * (
        solution @ fixed_factors.T - dense.has_cell(weights)
    )
    np.testing.assert_allclose(residuals @ fixed_factors + 0.8 * solution, 0, atol=1e-9)


@hypothesis_settings
@given(
    rng_strategy,
    st.integers(1, 8),
    st.sampled_from([ImplicitLoss(0.8), ObservedLoss(0.01)]),
)
def test_merged_partial_equations_are_independent_of_partitioning(rng, rank, loss):
    cells = random_cells(rng, 9, 60)
    fixed_factors = rng.normal(size=(60, rank))
    task_ids = rng.integers(12, size=cells.shape) * (rng.random(cells.shape) < 0.6)
    partitions = (
        to_sparse_rows(np.where(task_ids == task, cells, np.nan)) for task in range(12)
    )
    partials = (
        equations.build_partials(np.arange(9), rows, fixed_factors, loss)
        for rows in partitions
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(equations, "_BUFFER_BYTES", int(rng.integers(500, 12_000)))
        shuffled = pa.Table.from_batches(
            equations.combine_partials(partials, rank, loss)
        ).sort_by("id")
    merged = equations.merge(shuffled.to_batches(max_chunksize=5), rank, loss)
    actual = np.vstack(
        [
            batch.solve(loss, fixed_factors.T @ fixed_factors)
            for batch in _drop_empty_equations(merged)
        ]
    )
    expected = solve_rows(to_sparse_rows(cells), fixed_factors, loss)[
        dense.has_cell(cells).any(axis=1)
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)


def _drop_empty_equations(batches):
    return (
        equations.NormalEquations(*(field[batch.cells > 0] for field in batch))
        for batch in batches
    )


@hypothesis_settings
@given(rng_strategy, st.integers(1, 700), st.integers(1, 12), st.sampled_from([3, 200]))
def test_top_k_matches_stable_sort_with_duplicate_candidates(rng, size, k, copies):
    queries = rng.normal(size=(20, 7)) * (np.arange(20) > 0)[:, None]
    candidates = rng.normal(size=(size, 7))[rng.integers(1 + size // copies, size=size)]
    excluded = random_cells(rng, rng.choice([20, 80]), size)[:20]
    matches = find_top_k_matches(queries, candidates, k, to_sparse_rows(excluded))
    for row, query in enumerate(queries):
        order = np.argsort(-(query * candidates).sum(axis=1), kind="stable")
        expected = order[np.isnan(excluded[row, order])][:k]
        assert matches.columns[matches.rows == row].tolist() == expected.tolist()
        assert matches.places[matches.rows == row].tolist() == list(
            range(1, len(expected) + 1)
        )


@pytest.mark.parametrize("spread", [0.1, 10.0], ids=["tight tastes", "no structure"])
def test_shortlist_search_meets_recall_threshold(spread):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 16))[rng.integers(8, size=3_000)]
    queries = centroids + spread * rng.normal(size=centroids.shape)
    candidates = rng.normal(size=(400, 16))
    played = (
        rng.random((3_000, 400)) < np.where(np.arange(3_000) % 100, 0.02, 0.98)[:, None]
    )
    excluded = to_sparse_rows(np.where(played, 1.0, np.nan))
    exact = find_top_k_matches(queries, candidates, 10, excluded)
    is_calibration = exact.rows < 1_000
    ground_truth = (
        queries[exact.rows[is_calibration]],
        candidates[exact.columns[is_calibration]],
    )
    index = Shortlists.calibrated(
        queries[1_000:2_000], *ground_truth, recall=0.97, seed=0
    )
    approx = Matches.concatenate(index.search(queries, candidates, 10, excluded))
    assert index.listed(candidates).mean() < (0.1 if spread < 1 else 0.9)
    assert not played[approx.rows, approx.columns].any()
    assert (
        np.isin(
            approx.rows * 400 + approx.columns, exact.rows * 400 + exact.columns
        ).mean()
        > 0.94
    )


def test_solve_batch_handles_singular_system():
    lhs = np.array([np.full((2, 2), 1e20) + 0.01 * np.eye(2), 2 * np.eye(2)])
    rhs = np.array([[[1e20], [1e20]], [[2.0], [6.0]]])
    np.testing.assert_allclose(solve_batch(lhs, rhs)[:, :, 0], [[0.5, 0.5], [1, 3]])


def test_to_matrix_rejects_wrong_vector_width():
    with pytest.raises(ValueError, match="2 entries"):
        to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]), 2)
