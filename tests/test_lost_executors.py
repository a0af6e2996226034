"""Test that results are unchanged when Spark recomputes shuffle output after executor loss."""

import pytest

from tastegrid.plans import implicit, play_matrix, play_matrix_sql, vectors, vectors_sql
from tests.support import dense
from tests.support.compare import assert_matches_sql, assert_rows, stack_factor_rows
from tests.support.crashes import losing_executors
from tests.support.settings import NO_BROADCAST_CONF


def test_training_recovers_from_executor_loss(spark, quirky):
    *_, (x, y) = dense.implicit_steps(quirky.weights, quirky.x)
    with losing_executors(spark):
        model = implicit.implicit_fit_warm_start(spark, quirky.folder)
        assert_rows(
            model, stack_factor_rows(quirky.users, x, quirky.songs, y), tolerance=1e-7
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            play_matrix.play_matrix_export, play_matrix_sql.NUMBERED_CELLS, id="export"
        ),
        pytest.param(vectors.score_pairs, vectors_sql.SCORED_UPDATES, id="lookups"),
    ],
)
def test_jobs_without_broadcasts_recover_from_executor_loss(
    spark, quirky, configured, job, statement
):
    with configured(NO_BROADCAST_CONF), losing_executors(spark):
        assert_matches_sql(job(spark, quirky.folder), quirky, statement)
