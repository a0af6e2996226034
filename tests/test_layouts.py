"""Test that approximate and randomly initialized jobs return the same rows in any data layout."""

import numpy as np
import pytest

from tastegrid.operators.matrix import HistoryMatrix, arrange, narrowed
from tastegrid.plans import decomposition, recommendations, regression
from tastegrid.plans.inputs import load_history_cells
from tastegrid.runtime import limits
from tastegrid.sources.tables import Tables
from tests.support.compare import assert_rows, collect_rows
from tests.support.odd_tables import copy_tables
from tests.support.settings import NO_BROADCAST_CONF

ALTERNATE_LAYOUT_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "3",
    limits.TILE_ROWS: "400",
}


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (decomposition.approx_svd, {"rank": 2}),
        (regression.song_count_regression, {}),
        (recommendations.approx_top_songs, {"recall": 0.9}),
    ],
)
def test_results_are_independent_of_partitioning_and_limits(
    spark, quirky, configured, tmp_path, job, options
):
    vectors = np.random.default_rng(0).normal(size=(1_200, 40)).tolist()
    user_rows = [(user, vector, None) for user, vector in enumerate(vectors)]
    folder = copy_tables(quirky.folder, tmp_path, user_vectors=lambda _: user_rows)
    expected = collect_rows(job(spark, folder, **options))
    with configured(ALTERNATE_LAYOUT_CONF):
        assert_rows(job(spark, folder, **options), expected, tolerance=1e-7)


def test_narrowing_switches_to_broadcast_layout_with_same_random_factors(
    spark, quirky, configured
):
    tables = Tables(spark, quirky.folder)
    with configured({limits.BROADCAST_BYTES: str(len(quirky.songs) * 8 * 10)}):
        wide = arrange(
            load_history_cells(tables), "play_count", tables.listeners, tables.songs, 96
        )
        narrow = narrowed(wide.scaled(2.0), 8)
    assert isinstance(narrow, HistoryMatrix) and not isinstance(wide, HistoryMatrix)
    assert_rows(narrow.cells, collect_rows(wide.scaled(2.0).cells))
    assert_rows(
        narrow.random_panel(3, 1).to_frame(),
        collect_rows(wide.random_panel(3, 1).to_frame()),
    )
