from itertools import product

import numpy as np
import pytest

from tastegrid.plans import evaluation, evaluation_sql
from tests.support import dense
from tests.support.compare import assert_matches_sql, collect_rows


def test_weighted_error(spark, data):
    errors = evaluation.implicit_weighted_error(spark, data.folder)
    assert_matches_sql(errors, data, evaluation_sql.WEIGHTED_ERRORS)


@pytest.mark.unbroadcast
def test_full_loss(spark, data):
    loss = evaluation.implicit_full_loss(spark, data.folder)
    assert_matches_sql(loss, data, evaluation_sql.LOSS_PARTS)


def test_error_by_activity(spark, data):
    errors = evaluation.error_by_activity(spark, data.folder)
    assert_matches_sql(errors, data, evaluation_sql.ERRORS_BY_BAND)


@pytest.mark.unbroadcast
def test_ranking_metrics(spark, data):
    metrics = evaluation.ranking_metrics(spark, data.folder)
    assert_matches_sql(metrics, data, evaluation_sql.RANKING_METRICS)


@pytest.mark.unbroadcast
def test_mean_percentile_rank(spark, data):
    ranks = evaluation.mean_percentile_rank(spark, data.folder)
    assert_matches_sql(ranks, data, evaluation_sql.PERCENTILE_RANKS)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    played = dense.has_cell(data.counts)
    scores = (data.x @ data.y.T)[played]
    errors = (1 + data.weights[played]) * (1 - scores) ** 2
    measures = {"count": data.counts[played], "error": errors, "score": scores}

    rows = sorted(collect_rows(evaluation.approx_error_quantiles(spark, data.folder)))
    keys = (
        product(measures, (1, 25, 50, 75, 90, 99), [len(scores)]) if len(scores) else []
    )
    assert [row[:3] for row in rows] == list(keys)
    for measure, percentile, cell_count, estimate in rows:
        is_equal = np.isclose(
            np.sort(measures[measure]), estimate, rtol=1e-12, atol=1e-15
        )
        rank_errors = np.abs(
            1 + np.flatnonzero(is_equal) - cell_count * percentile / 100
        )
        assert rank_errors.min() <= cell_count / 1_000 + 1
