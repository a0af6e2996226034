import numpy as np
import pytest

from tastegrid.plans import recommendations, recommendations_sql
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import (
    assert_matches_sql,
    assert_approx_top_k,
    assert_rows,
    collect_ranked_lists,
)


@pytest.mark.unbroadcast
def test_top_songs(spark, data, output):
    recs = recommendations.recommend_top_songs(spark, data.folder, output)
    assert_matches_sql(recs, data, recommendations_sql.TOP_SONGS)
    assert Store(spark, output).read("lists").count() == recs.count()


@pytest.mark.unbroadcast
def test_top_audiences(spark, data):
    audiences = recommendations.song_top_audience(spark, data.folder)
    assert_matches_sql(audiences, data, recommendations_sql.TOP_AUDIENCES)


def test_exposure(spark, data):
    exposure = recommendations.recommendation_exposure(spark, data.folder)
    assert_matches_sql(exposure, data, recommendations_sql.SONG_EXPOSURE)


@pytest.mark.unbroadcast
def test_popular_fallback(spark, data):
    recs = recommendations.recommend_popular_fallback(spark, data.folder)
    assert_matches_sql(recs, data, recommendations_sql.POPULAR_UNHEARD_SONGS)


@pytest.mark.unbroadcast
def test_approx_top_songs_are_close_to_exact_top_k(spark, data):
    assert_approximate_lists(spark, data)


def test_approx_top_songs_with_shared_shortlists(spark, datasets):
    assert_approximate_lists(spark, datasets("sf0.1"))


def assert_approximate_lists(spark, data):
    users = sorted(
        row["user_id"] for row in data.rows("user_vectors") if any(row["play_factors"])
    )
    songs = sorted(row["song_id"] for row in data.rows("song_vectors"))
    scores = data.vectors("user", users) @ data.vectors("song", songs).T
    scores[dense.has_cell(dense.to_dense(data.heard, users, songs))] = np.nan
    assert_approx_top_k(
        recommendations.approx_top_songs(spark, data.folder), users, songs, scores
    )


@pytest.mark.unbroadcast
def test_explanations(spark, data):
    songs, expected = np.array(data.songs), []
    regularized_gram = 0.8 * np.eye(40) + data.y.T @ data.y
    for user, row in zip(data.users, data.weights):
        played = dense.has_cell(row)
        w, y = row[played], data.y[played]
        if not y.any() or played.all():
            continue
        inverse = np.linalg.inv(regularized_gram + (y.T * w) @ y)
        scores = np.where(
            played, -np.inf, (data.y * (inverse @ ((1 + w) @ y))).sum(axis=1)
        )
        top_index = scores.argmax()
        contributions = (1 + w) * (y * (inverse @ data.y[top_index])).sum(axis=1)
        for rank, index in enumerate(np.argsort(-contributions, kind="stable")[:3], 1):
            explanation = (songs[played][index], contributions[index])
            expected.append(
                (user, rank, songs[top_index], scores[top_index], *explanation)
            )
    result = recommendations.explain_recommendations(spark, data.folder)
    assert_rows(result, expected, tolerance=1e-7)


def test_learned_recommendations_exclude_played_songs_and_flag_hits(spark, data):
    check_learned_lists(spark, data)


def test_learned_recommendations_outperform_popularity_baseline(spark, datasets):
    hits, baseline_hits = check_learned_lists(spark, datasets("sf0.01"))
    assert hits >= 2 * baseline_hits >= 400


def check_learned_lists(spark, data):
    recs_by_user = collect_ranked_lists(
        recommendations.recommend_learned(spark, data.folder)
    )
    songs = np.array(data.songs)
    played = dense.has_cell(data.counts)
    listener_counts = played.sum(axis=0)
    popularity_order = np.argsort(-listener_counts, kind="stable")[
        : np.count_nonzero(listener_counts)
    ]
    hits = baseline_hits = 0
    for user, user_played in zip(data.users, played):
        candidates = (
            songs[popularity_order[~user_played[popularity_order]]].tolist()
            if user_played.any()
            else []
        )
        recs = recs_by_user.pop(user, [])
        assert len({song for song, _, _ in recs} & set(candidates)) == len(recs)
        assert len(recs) == min(10, len(candidates))
        assert recs == sorted(recs, key=lambda rec: -rec[1])
        assert all(hit == ((user, song) in data.feed) for song, _, hit in recs)
        hits += sum(hit for _, _, hit in recs)
        baseline_hits += sum((user, song) in data.feed for song in candidates[:10])
    assert not recs_by_user
    return hits, baseline_hits
