import math
from statistics import NormalDist

import numpy as np
import pytest

from tastegrid.operators.factors import normal_factors
from tastegrid.plans import vectors, vectors_sql
from tests.support.compare import assert_matches_sql, collect_rows


def test_gram_matrices(spark, data):
    gram_df = vectors.factor_gram_matrix(spark, data.folder)
    assert_matches_sql(gram_df, data, vectors_sql.GRAM_MATRICES)


@pytest.mark.unbroadcast
def test_project_play_matrix(spark, data):
    assert_matches_sql(
        vectors.project_play_matrix(spark, data.folder), data, vectors_sql.PROFILES
    )


def test_score_pairs(spark, data):
    assert_matches_sql(
        vectors.score_pairs(spark, data.folder), data, vectors_sql.SCORED_UPDATES
    )


@pytest.mark.parametrize(
    ("column", "width", "cdf"),
    [(2, 40, NormalDist().cdf), (3, 10, float)],
    ids=["normal", "uniform"],
)
def test_initial_factors_are_independent_samples(spark, datasets, column, width, cdf):
    data = datasets("sf0.01")
    rows = sorted(collect_rows(vectors.random_start_vectors(spark, data.folder)))
    keys = [
        *(("song", song) for song in data.songs),
        *(("user", user) for user in data.users),
    ]
    assert [row[:2] for row in rows] == keys

    samples = np.array([row[column] for row in rows])
    assert samples.shape == (len(keys), width)
    assert len(np.unique(samples, axis=0)) == len(samples)
    cdf_values = np.array([cdf(sample) for sample in np.sort(samples, axis=None)])
    assert np.abs(cdf_values - np.linspace(0, 1, samples.size)).max() < 2 / math.sqrt(
        samples.size
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(width)).max() < 5 / math.sqrt(
        len(samples)
    )


def test_initial_factors_depend_on_seed_but_not_partitioning(spark):
    def sample_factors(num_partitions, seed):
        return sorted(
            collect_rows(
                normal_factors(spark.range(0, 50, 1, num_partitions), "user", 3, seed)
            )
        )

    assert sample_factors(1, 7) == sample_factors(5, 7) != sample_factors(1, 8)
