"""Check that jobs avoid unnecessary shuffles of cells and vectors and shuffle no extra columns."""

import re
from unittest.mock import Mock

import numpy as np

from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.least_squares import solve_side
from tastegrid.operators.matrix import HistoryMatrix
from tastegrid.operators.reduction import FACTOR_SCHEMA
from tastegrid.plans import refresh, tuning
from tastegrid.runtime.frames import create_small_dataframe
from tests.support.compare import assert_rows, collect_rows
from tests.support.settings import NO_BROADCAST_CONF
from tests.test_plan_shapes import get_query_plan


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the query plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_cells_are_shuffled_before_joining_broadcast_factors(spark, configured):
    rng = np.random.default_rng(0)
    rows = [
        (user, song, rng.random()) for user in range(12) for song in range(user + 1)
    ]
    cells = create_small_dataframe(
        spark, rows, "user_id bigint, song_id bigint, value double"
    )
    songs = create_small_dataframe(
        spark, enumerate(rng.normal(size=(9, 3)).tolist(), 1), FACTOR_SCHEMA
    )
    with configured(NO_BROADCAST_CONF):
        expected = collect_rows(solve_side(cells, songs, "user", ImplicitLoss(0.8), 3))
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        user_factors = solve_side(cells, songs, "user", ImplicitLoss(0.8), 3)
        assert shuffled_columns(user_factors) == [{"id", "song_id", "value"}]
        assert_rows(user_factors, expected)


def test_refresh_defers_unknown_user_filtering_to_matrix_layout(
    spark, quirky, monkeypatch
):
    arrange_spy = Mock(wraps=refresh.arrange)
    monkeypatch.setattr(refresh, "arrange", arrange_spy)
    recommendations = refresh.recommendation_refresh(spark, quirky.folder, iterations=1)
    assert "listeners.parquet" not in " ".join(
        arrange_spy.call_args.args[0].inputFiles()
    )
    assert {row.user_id for row in recommendations.collect()} <= set(quirky.users)


def test_cross_validation_folds_do_not_reshuffle_histories(spark, quirky, monkeypatch):
    original_solve = HistoryMatrix._solve_per_song
    captured_dfs = []

    def solve_spy(matrix, df, *args):
        captured_dfs.append(df)
        return original_solve(matrix, df, *args)

    monkeypatch.setattr(HistoryMatrix, "_solve_per_song", solve_spy)
    tuning.implicit_cross_validation(spark, quirky.folder, folds=2, iterations=1)
    assert [shuffled_columns(df) for df in captured_dfs] == [[]] * 4
