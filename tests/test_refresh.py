from datetime import datetime

import numpy as np
import pytest

from tastegrid.plans import refresh
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import assert_rows, collect_ranked_lists, collect_rows
from tests.support.crashes import Crash, crash_at_commit
from tests.support.odd_tables import odd_rows, write_tables


def test_refresh_publishes_retrained_model_and_recommendations(spark, data, output):
    recs = refresh.recommendation_refresh(spark, data.folder, output)
    assert_refreshed(recs, Store(spark, f"{output}/model"), data, data.x, iterations=5)


def test_readers_see_previous_version_until_refresh_commits(
    spark, quirky, tmp_path, output
):
    def run_refresh(data):
        return refresh.recommendation_refresh(spark, data.folder, output, iterations=1)

    def open_model_store():
        return Store(spark, f"{output}/model")

    previous_recs = run_refresh(quirky)
    x = assert_refreshed(
        previous_recs, open_model_store(), quirky, quirky.x, iterations=1
    )
    rows, now = odd_rows(), datetime(2024, 5, 1)
    rows["play_updates"] += [
        (10**6 + song, 3, song, 50.0, now, now) for song in (2, 4, 6)
    ]
    updated_data = dense.Dataset(write_tables(tmp_path / "later", rows))

    with crash_at_commit(2), pytest.raises(Crash):
        run_refresh(updated_data)
    assert_rows(open_model_store().read("lists"), collect_rows(previous_recs))
    for _ in range(2):
        assert_refreshed(
            run_refresh(updated_data), open_model_store(), updated_data, x, iterations=1
        )
        assert open_model_store().version == 2


def assert_refreshed(result, store, data, initial_factors, iterations):
    counts = data.matrix(data.heard | data.feed)
    *_, (x, y) = dense.implicit_steps(
        counts * dense.alpha(counts), initial_factors, iterations
    )
    assert_rows(store.read("users"), zip(data.users, x), tolerance=1e-7)
    assert_rows(store.read("songs"), zip(data.songs, y), tolerance=1e-7)

    played = dense.has_cell(counts)
    recs_by_user = collect_ranked_lists(result)
    is_candidate = ~played & played.any(axis=0) & played.any(axis=1, keepdims=True)
    assert set(recs_by_user) <= set(data.users)
    for user, scores, candidate_mask in zip(data.users, x @ y.T, is_candidate):
        columns = np.searchsorted(
            data.songs, [song for song, _ in recs_by_user.get(user, [])]
        )
        actual_scores = [score for _, score in recs_by_user.get(user, [])]
        assert candidate_mask[columns].all() and len(set(columns)) == len(columns)
        np.testing.assert_allclose(actual_scores, scores[columns], atol=1e-7)
        np.testing.assert_allclose(
            actual_scores, np.sort(scores[candidate_mask])[::-1][:10], atol=1e-7
        )
    return x


@pytest.mark.unbroadcast
def test_fold_in_upserts_only_play_factors_of_updated_users(spark, data, output):
    rows_by_user = {row["user_id"]: row for row in data.rows("user_vectors")}
    fold_in_rows = dense.fold_in(data)
    expected = [
        (user, cell_count, user not in rows_by_user, vector)
        for user, cell_count, vector in fold_in_rows
    ]
    assert_rows(refresh.fold_in_listeners(spark, data.folder, output), expected)

    for user, _, vector in fold_in_rows:
        new_row = {"user_id": user, "play_factors": None, "rating_factors": None}
        rows_by_user.setdefault(user, new_row)["play_factors"] = vector
    written_df = Store(spark, output).read("user_vectors")
    assert_rows(written_df, [tuple(row.values()) for row in rows_by_user.values()])


def test_fold_in_is_idempotent(spark, quirky, output):
    first_result = collect_rows(refresh.fold_in_listeners(spark, quirky.folder, output))
    version = Store(spark, output).version
    assert_rows(refresh.fold_in_listeners(spark, quirky.folder, output), first_result)
    assert Store(spark, output).version == version
