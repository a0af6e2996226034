import math

import numpy as np
import pytest

from tastegrid.llm.neighbours import CollisionIndex, LSHConfig, nearest_neighbours
from tastegrid.llm.queries import embedding_neighbours
from tests.llm.corpus import read_rows, table
from tests.support.compare import assert_rows, collect_ranked_lists

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours, queries, rows):
    """Return recall@10, asserting that each list is full, sorted and has exact distances."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    hits = []
    assert sorted(neighbours) == sorted(i for i, _ in queries)
    for query_id, query_vector in queries:
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(vectors - query_vector, axis=1))
        )
        ground_truth = sorted((d, i) for i, d in distances.items() if i != query_id)[
            :10
        ]
        retrieved = [(score, i) for i, score in neighbours[query_id]]
        assert len(retrieved) == 10 and retrieved == sorted(retrieved)
        assert all(
            math.isclose(score, distances[i], abs_tol=1e-12) for score, i in retrieved
        )
        hits += [i in dict(neighbours[query_id]) for _, i in ground_truth]
    return np.mean(hits)


def test_job_recall_is_at_least_90_percent(spark, sample):
    rows = read_rows(sample, "embeddings", "vec_id", "embedding")
    neighbours = collect_ranked_lists(embedding_neighbours(spark, sample))
    assert recall(neighbours, [row for row in rows if row[0] % 100 == 0], rows) >= 0.9


def test_recall_across_shards_and_query_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((3_000, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries_df = table(spark, rows[::20], SCHEMA)
    candidates_df = table(spark, rows, SCHEMA)
    neighbours = collect_ranked_lists(
        nearest_neighbours(queries_df, candidates_df, shard_rows=700, block_queries=60)
    )
    assert recall(neighbours, rows[::20], rows) >= 0.97
    assert neighbours[60] == [(i, 0.0) for i in range(0, 30, 3)]


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_search_verifies_few_candidates_at_any_vector_scale(scale):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((50, 32))
    vectors = scale * (
        centres[rng.integers(50, size=5_000)] + rng.normal(0, 0.2, (5_000, 32))
    )
    ids = np.arange(len(vectors))
    searches = CollisionIndex(ids, vectors, LSHConfig()).search(
        ids[:40], vectors[:40], 10
    )
    assert np.mean([1 - search.unverified.mean() for search in searches]) < 0.05
    neighbours = {
        s.query_id: list(zip(s.rows.tolist(), s.distances / scale)) for s in searches
    }
    rows = list(enumerate(vectors / scale))
    assert recall(neighbours, rows[:40], rows) >= 0.95


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, -3.0]),
    ]
    rows += [(None, [1.0, 0.1]), (3, [1.0, 2.0, 3.0]), *enumerate(invalid_vectors, 10)]
    df = table(spark, rows, SCHEMA)
    expected = [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (1, 1, 0, 3.0), (1, 2, 2, 6.0)]
    assert_rows(nearest_neighbours(df, df), [*expected, (2, 1, 0, 3.0), (2, 2, 1, 6.0)])


def test_empty_input(spark, no_rows):
    assert_rows(embedding_neighbours(spark, no_rows), [])
