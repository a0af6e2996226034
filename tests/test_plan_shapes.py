"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.matrix import arrange
from tastegrid.plans import evaluation, recommendations
from tastegrid.plans.inputs import load_history_cells, open_matrix
from tastegrid.runtime.limits import BROADCAST_BYTES, IDS_PER_PARTITION
from tastegrid.sources.store import Store
from tastegrid.sources.tables import Tables
from tests.support.compare import cells_of
from tests.support.settings import NO_BROADCAST_CONF


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_history_cells_use_predicate_pushdown_and_partial_aggregation(spark, quirky):
    plan = get_query_plan(load_history_cells(Tables(spark, quirky.folder)))
    assert "GreaterThan(play_count,0.0)" in plan
    assert "partial_max_by" in plan
    assert "title" not in plan and "joined_at" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_solve_users_avoids_shuffle_only_when_songs_fit_broadcast_limit(
    spark, quirky, configured
):
    tables = Tables(spark, quirky.folder)
    cells = load_history_cells(tables)
    required_bytes = len(quirky.songs) * (40 + 1) * 8
    for limit, expect_shuffle in ((required_bytes, False), (required_bytes - 1, True)):
        with configured({BROADCAST_BYTES: str(limit)}):
            matrix = arrange(cells, "play_count", tables.listeners, tables.songs, 40)
        songs = matrix.panel(tables.play_factors("song"), 40)
        assert (
            "Exchange" in get_query_plan(matrix.solve_users(songs, ImplicitLoss(0.8)))
        ) == expect_shuffle


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "tiled"]
)
@pytest.mark.parametrize(
    "job",
    [
        recommendations.recommendation_exposure,
        recommendations.song_top_audience,
        recommendations.recommend_popular_fallback,
        recommendations.approx_top_songs,
        evaluation.mean_percentile_rank,
    ],
)
def test_searches_avoid_cross_joins_and_use_window_group_limits(
    spark, quirky, configured, settings, job
):
    with configured(settings):
        plan = get_query_plan(job(spark, quirky.folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )
    windows = re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE)
    assert len(re.findall(r"row_number\(\), \d+, Partial", plan)) == len(windows)


def test_user_lookup_prunes_partitions(spark, quirky, configured):
    with configured({IDS_PER_PARTITION: "10"}):
        matrix = open_matrix(Tables(spark, quirky.folder), Store(spark, None))
    cells = matrix.cells_of(spark.range(3, 4).toDF("user_id"))
    assert (
        len({path.split("/")[-2] for path in matrix.store.read("cells").inputFiles()})
        > 8
    )
    assert re.search(
        r"PartitionFilters: \[.*partition#\d+ = \d+", get_query_plan(cells)
    )
    expected = {
        (u, s): n for (u, s), n in quirky.heard.items() if u == 3 and s in quirky.songs
    }
    assert cells_of(cells, "play_count") == expected


def test_popularity_baseline_adds_no_scoring_pass(spark, quirky):
    plan = get_query_plan(evaluation.ranking_metrics(spark, quirky.folder))
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.MULTILINE)) == 1
