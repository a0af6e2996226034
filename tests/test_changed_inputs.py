"""Tests for rerunning a job against the same store after the id tables and play history change."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastegrid.plans import play_matrix, play_matrix_sql, refresh
from tastegrid.runtime.limits import IDS_PER_PARTITION
from tastegrid.sources.store import Store
from tastegrid.streaming import models, plays, plays_sql
from tests.support import dense
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_factor_matrix,
    collect_rows,
)
from tests.support.odd_tables import odd_rows, to_arrow, write_tables
from tests.test_refresh import assert_refreshed

WITHDRAWN_SONG = 10
CLOSED_ACCOUNT = 9
NEW_LISTENER = 1_000
NOW = datetime(2024, 5, 1)
LATE_UPDATES = [
    (10**6, 3, 2, 50.0, NOW, NOW),
    (10**6 + 1, 3, WITHDRAWN_SONG, 5.0, NOW, NOW),
]


def make_changed_rows(history="grown"):
    """Build updated tables where the new user has historical plays and new records overlap the feed's keys."""
    rows = odd_rows()
    rows["songs"] = [row for row in rows["songs"] if row[0] != WITHDRAWN_SONG]
    rows["listeners"] = [row for row in rows["listeners"] if row[0] != CLOSED_ACCOUNT]
    rows["listeners"].append((NEW_LISTENER, None))
    new_plays = [(10**6 + n, 3 * (n % 40), 2 * (n % 13), 1.5 + n) for n in range(100)]
    rows["play_counts"] = (
        rows["play_counts"][0 if history == "grown" else 300 :] + new_plays
    )
    return rows | {"play_updates": rows["play_updates"] + LATE_UPDATES}


@pytest.fixture
def twice(spark, configured, tmp_path, output):
    """Provide a helper that runs a job, updates its inputs in place, and returns the rerun's result and inputs."""

    def run(job, history="grown", **options):
        folder = tmp_path / "input"
        rows = make_changed_rows(history)
        Path(folder, "play_updates.parquet").mkdir(parents=True)
        batches = odd_rows(), rows | {"play_updates": LATE_UPDATES}
        for batch_id, batch in enumerate(batches):
            for name in (
                "listeners",
                "songs",
                "play_counts",
                "user_vectors",
                "song_vectors",
            ):
                pq.write_table(to_arrow(name, batch[name]), folder / f"{name}.parquet")
            updates = to_arrow("play_updates", batch["play_updates"])
            pq.write_table(
                updates, folder / "play_updates.parquet" / f"{batch_id}.parquet"
            )
            with configured({IDS_PER_PARTITION: "40"}):
                result = job(spark, str(folder), output, **options)
        return result, dense.Dataset(write_tables(tmp_path / "changed", rows))

    return run


@pytest.mark.parametrize("history", ["grown", "rewritten"])
def test_upsert(twice, history):
    cells, updated_data = twice(play_matrix.play_matrix_upsert, history)
    assert_matches_sql(cells, updated_data, play_matrix_sql.MERGED_CELLS)


def test_stats(spark, twice, output):
    stats, updated_data = twice(plays.stream_matrix_stats)
    assert_matches_sql(stats, updated_data, plays_sql.MERGED_STATS)
    assert_rows(Store(spark, output).read("stats"), collect_rows(stats))


def test_fold_in(twice):
    vectors, updated_data = twice(models.stream_fold_in)
    assert_rows(vectors, dense.fold_in(updated_data))


def test_recommendation_refresh(spark, quirky, twice, output):
    recommendations, updated_data = twice(refresh.recommendation_refresh, iterations=1)
    previous_x = collect_factor_matrix(
        Store(spark, f"{output}/model", 1).read("users"), quirky.users, 40
    )
    initial_x = np.array(
        [
            dict(zip(quirky.users, previous_x)).get(u, np.zeros(40))
            for u in updated_data.users
        ]
    )
    assert_refreshed(
        recommendations,
        Store(spark, f"{output}/model"),
        updated_data,
        initial_x,
        iterations=1,
    )
    assert recommendations.where(recommendations.song_id == WITHDRAWN_SONG).isEmpty()


def test_model_refresh(spark, twice, output):
    _, updated_data = twice(models.stream_model_refresh)
    latest = Store(spark, output)

    def read_factors(store, name, ids):
        vectors_by_id = dict(collect_rows(store.read(name).select("id", "factors")))
        assert vectors_by_id.keys() <= set(ids)
        return np.array([vectors_by_id.get(i, [0.0] * 40) for i in ids])

    previous = Store(spark, output, latest.version - 1)
    x = read_factors(previous, "users", updated_data.users)
    y = read_factors(previous, "songs", updated_data.songs)
    counts = updated_data.matrix(updated_data.heard | updated_data.feed)
    weights = counts * dense.alpha(counts)
    user_index = updated_data.users.index(3)
    song_index = updated_data.songs.index(2)
    y[[song_index]] = dense.solve_implicit(weights.T[[song_index]], x)
    x[[user_index]] = dense.solve_implicit(weights[[user_index]], y)
    assert latest.facts["alpha"] == pytest.approx(dense.alpha(counts))
    np.testing.assert_allclose(
        read_factors(latest, "songs", updated_data.songs), y, atol=1e-8
    )
    np.testing.assert_allclose(
        read_factors(latest, "users", updated_data.users), x, atol=1e-8
    )
