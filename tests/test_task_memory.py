"""Check that per-task memory and shuffle output stay bounded as the number of listeners grows."""

import tracemalloc
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.kernels.batches import to_batch, to_vectors, rebatch
from tastegrid.kernels.equations import combine_partials, build_partials
from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators import ratings
from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.factors import group_batch_by_id
from tastegrid.operators.matrix import histories
from tastegrid.plans import ratings as rating_jobs
from tests.test_plan_shapes import get_query_plan

SONGS = 2_000
MEGABYTE = 1 << 20


def history_batches(listeners, cells=20):
    """Yield listener histories of `cells` distinct songs each, using Spark's Arrow batch size."""
    rng = np.random.default_rng(0)
    for ids in np.arange(listeners).reshape(-1, 10_000):
        songs = (rng.integers(SONGS, size=(len(ids), 1)) + 7 * np.arange(cells)) % SONGS
        yield to_batch(id=ids, songs=songs, values=rng.random(songs.shape))


def make_history_reader(width, loss=None):
    catalogue = np.arange(SONGS), np.random.default_rng(1).normal(size=(SONGS, width))
    return histories._Reader(SimpleNamespace(value=catalogue), width, 1.0, None, loss)


def measure_peak_memory(task, batches):
    """Run the task and return its peak traced memory in bytes and its output row count."""
    tracemalloc.start()
    try:
        row_count = sum(batch.num_rows for batch in task(batches))
        return tracemalloc.get_traced_memory()[1], row_count
    finally:
        tracemalloc.stop()


def assert_bounded_memory(task, make_batches=history_batches):
    """Assert that tripling the input increases peak memory by less than 25%.

    Return the output row count for the larger input.
    """
    (small_peak, _), (large_peak, row_count) = (
        measure_peak_memory(task, make_batches(size)) for size in (20_000, 60_000)
    )
    assert large_peak < 1.25 * small_peak
    return row_count


@pytest.mark.parametrize("width", [1, 200])
def test_rebatch_splits_large_batches_and_preserves_rows(width):
    rows = to_batch(id=np.arange(25_000), factors=np.ones((25_000, width)))
    batches = list(rebatch([rows[:0], rows[:3], rows[3:], rows[:0]]))
    assert all(
        0 < batch.num_rows <= 10_000 and batch.nbytes < 5 * MEGABYTE
        for batch in batches
    )
    assert pa.concat_batches(batches).equals(rows)


def test_rebatch_does_not_split_oversized_rows():
    rows = to_batch(factors=np.ones((2, MEGABYTE)))
    assert list(rebatch([rows])) == [rows[:1], rows[1:]]


def test_training_pass_emits_one_row_per_song_plus_totals():
    task = partial(
        histories._compute_partials,
        make_history_reader(40, ImplicitLoss(0.8)),
        1,
        histories._PassOutputs(),
    )
    assert assert_bounded_memory(task) == SONGS + 1


def test_pass_with_fit_metrics_uses_bounded_memory():
    reader = make_history_reader(40, ImplicitLoss(0.8))
    task = partial(
        histories._compute_partials, reader, 1, histories._PassOutputs(fit=True)
    )
    assert assert_bounded_memory(task) == SONGS + 1


def started_batches(listeners, rank=40, cells=20):
    """Yield the batches from `history_batches` with an initial factor vector for each listener."""
    for batch in history_batches(listeners, cells):
        yield batch.append_column(
            "factors", to_vectors(np.ones((batch.num_rows, rank)))
        )


def test_solving_songs_from_initial_factors_uses_bounded_memory():
    reader = make_history_reader(40, ImplicitLoss(0.8))
    task = partial(histories._compute_partials, reader, 1, histories._PassOutputs())
    assert assert_bounded_memory(task, started_batches) == SONGS + 1


def test_product_with_wide_matrix_emits_one_row_per_song():
    task = partial(histories._add_per_song, make_history_reader(96))
    assert assert_bounded_memory(task) == SONGS


def test_initial_factors_of_different_rank_use_bounded_memory():
    reader = make_history_reader(24, ImplicitLoss(0.8))
    task = partial(histories._compute_partials, reader, 1, histories._PassOutputs())
    assert assert_bounded_memory(task, partial(started_batches, rank=24)) == SONGS + 1


def test_training_on_long_histories_uses_bounded_memory():
    reader = make_history_reader(40, ImplicitLoss(0.8))
    task = partial(histories._compute_partials, reader, 1, histories._PassOutputs())
    assert assert_bounded_memory(task, partial(started_batches, cells=60)) == SONGS + 1


def test_low_rank_training_uses_bounded_memory():
    reader = make_history_reader(10, ImplicitLoss(0.8))
    task = partial(
        histories._compute_partials, reader, 1, histories._PassOutputs(fit=True)
    )
    assert assert_bounded_memory(task) == SONGS + 1


def test_product_over_long_rows_uses_bounded_memory():
    task = partial(histories._add_per_song, make_history_reader(20))
    assert assert_bounded_memory(task, partial(history_batches, cells=100)) == SONGS


def test_pass_emitting_user_factors_uses_bounded_memory():
    reader = make_history_reader(40, ImplicitLoss(0.8))
    task = partial(
        histories._compute_partials,
        reader,
        1,
        histories._PassOutputs(fit=True, users=True),
    )
    assert assert_bounded_memory(task) == 60_000 + SONGS + 1


def tile_sizes(spark, queries):
    """Return the row counts and byte sizes of the query tiles when one task reads all queries."""

    def measure(tile):
        yield to_batch(
            rows=np.array([len(tile.ids)]), bytes=np.array([tile.batch.nbytes])
        )

    catalogue = Catalogue(spark.range(3).selectExpr("id", "array(1D) AS factors"), 1)
    query_df = queries.selectExpr("*", "array(1D) AS factors").coalesce(1)
    return np.array(
        catalogue.scan(query_df, measure, "rows bigint, bytes bigint").collect()
    ).T


def test_long_exclusion_lists_reduce_rows_per_tile(spark):
    queries = spark.range(5_000).selectExpr("id", "sequence(1L, 400L) AS excluded")
    row_counts, byte_sizes = tile_sizes(spark, queries)
    assert row_counts.sum() == 5_000 and byte_sizes.max() < 5 * MEGABYTE


def test_transposed_product_uses_bounded_memory():
    task = partial(histories._add_per_song, make_history_reader(40))
    assert assert_bounded_memory(task, started_batches) == SONGS


def test_wide_product_over_short_rows_uses_bounded_memory():
    task = partial(histories._add_per_song, make_history_reader(96))
    assert assert_bounded_memory(task, partial(history_batches, cells=2)) == SONGS


def test_partial_equations_are_combined_across_batches_into_one_row_per_song():
    loss = ImplicitLoss(0.8)
    vectors = np.ones((10_000, 40))

    def make_joined_batches(size):
        for ids in np.arange(4 * size).reshape(-1, len(vectors)):
            yield to_batch(id=ids % SONGS, value=np.ones(len(ids)), factors=vectors)

    def task(batches):
        partials = (
            build_partials(*group_batch_by_id(batch, 40), loss)
            for batch in rebatch(batches)
        )
        return combine_partials(partials, 40, loss)

    assert assert_bounded_memory(task, make_joined_batches) == SONGS


def test_scoring_many_listeners_limits_rows_per_tile(spark):
    row_counts, _ = tile_sizes(spark, spark.range(45_000))
    assert row_counts.sum() == 45_000 and row_counts.max() <= 10_000


def test_final_pass_without_song_solve_uses_bounded_memory():
    reader = make_history_reader(40, ImplicitLoss(0.8))
    task = partial(
        histories._compute_partials,
        reader,
        1,
        histories._PassOutputs(True, songs=False, users=True),
    )
    assert assert_bounded_memory(task) == 60_000 + 1


def test_transposed_product_over_long_rows_uses_bounded_memory():
    task = partial(histories._add_per_song, make_history_reader(10))
    assert (
        assert_bounded_memory(task, partial(started_batches, rank=10, cells=100))
        == SONGS
    )


def capture_initial_factor_plans(monkeypatch, job):
    """Return query plans for initial factors whose Gram matrix a rating job computes in Python."""
    gram_matrix_spy = Mock(wraps=ratings.gram_matrix)
    monkeypatch.setattr(ratings, "gram_matrix", gram_matrix_spy)
    job(iterations=1)
    return [get_query_plan(call.args[0]) for call in gram_matrix_spy.call_args_list]


def test_rank_sweep_uses_one_python_worker_per_task(spark, quirky, monkeypatch):
    sweep = partial(rating_jobs.explicit_rank_sweep, spark, quirky.folder, (2, 3))
    assert [
        "EvalPython" in plan
        for plan in capture_initial_factor_plans(monkeypatch, sweep)
    ] == [False, False]


def test_training_from_random_init_uses_one_python_worker_per_task(
    spark, quirky, monkeypatch
):
    train = partial(rating_jobs.explicit_train_from_ratings, spark, quirky.folder)
    assert [
        "EvalPython" in plan
        for plan in capture_initial_factor_plans(monkeypatch, train)
    ] == [False]
