import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastegrid.plans import ingest_sql
from tastegrid.sources.store import Store
from tastegrid.sources.tables import SCHEMAS
from tastegrid.streaming import models, plays, plays_sql, regression
from tests.support import dense
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.crashes import crash_at_batch

SQL_JOBS = [
    pytest.param(plays.stream_play_lines_ingest, plays_sql.FILE_QUALITY, id="lines"),
    pytest.param(plays.stream_play_matrix, plays_sql.FEED_CELLS, id="matrix"),
    pytest.param(plays.stream_matrix_stats, plays_sql.MERGED_STATS, id="stats"),
    pytest.param(plays.stream_daily_error, plays_sql.DAILY_ERRORS, id="errors"),
]


class Feed:
    """A dataset copy that streams one table as three files, with its rows in random order."""

    def __init__(self, data, table, folder):
        self.folder = str(folder)
        self.landing = folder / f"{table}.parquet"
        self.landing.mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            (folder / f"{name}.parquet").symlink_to(
                Path(data.folder, f"{name}.parquet")
            )
        rows = pq.read_table(f"{data.folder}/{table}.parquet")
        permutation = np.random.default_rng(0).permutation(rows.num_rows)
        self.deliveries = [
            rows.take(indices) for indices in np.array_split(permutation, 3)
        ]

    def deliver(self, file_index):
        path = self.landing / f"{file_index}.parquet"
        pq.write_table(self.deliveries[file_index], path)
        os.utime(path, (1e9 + file_index, 1e9 + file_index))

    def run_with_stops(self, job, spark, output):
        """Run the job with one file per batch, crashing just before and after the second commit."""
        self.deliver(0)
        self.deliver(1)
        for after in (False, True):
            with crash_at_batch(1, after), pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                job(spark, self.folder, output, files_per_batch=1)
        self.deliver(2)
        return job(spark, self.folder, output, files_per_batch=1)


@pytest.mark.parametrize(("job", "statement"), SQL_JOBS)
def test_final_result_matches_sql(spark, data, job, statement):
    assert_matches_sql(job(spark, data.folder), data, statement)


@pytest.mark.parametrize(("job", "statement"), SQL_JOBS[1:])
def test_invariant_to_order_batching_and_crashes(
    spark, quirky, tmp_path, output, job, statement
):
    feed = Feed(quirky, "play_updates", tmp_path / "input")
    assert_matches_sql(feed.run_with_stops(job, spark, output), quirky, statement)


def test_lines_are_written_exactly_once_across_crashes(spark, quirky, tmp_path, output):
    feed = Feed(quirky, "play_lines", tmp_path / "input")
    report = feed.run_with_stops(plays.stream_play_lines_ingest, spark, output)
    assert_matches_sql(report, quirky, plays_sql.FILE_QUALITY)
    for table, statuses in (
        ("accepted", "'ok'"),
        ("quarantine", "'malformed', 'unknown_id'"),
    ):
        query = f"SELECT line_id FROM ({ingest_sql.TYPED_PLAY_LINES}) WHERE status IN ({statuses})"
        assert_matches_sql(
            Store(spark, output).read(table).select("line_id"), quirky, query
        )


def test_feed_without_files_returns_no_rows(spark, quirky, tmp_path):
    feed = Feed(quirky, "play_updates", tmp_path)
    for job in (
        plays.stream_play_matrix,
        plays.stream_daily_error,
        models.stream_fold_in,
    ):
        assert job(spark, feed.folder).isEmpty()


def test_daily_errors_do_not_depend_on_session_time_zone(spark, quirky, configured):
    with configured({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        daily_errors = plays.stream_daily_error(spark, quirky.folder)
        assert_matches_sql(daily_errors, quirky, plays_sql.DAILY_ERRORS)


def test_fold_in(spark, data):
    assert_rows(models.stream_fold_in(spark, data.folder), dense.fold_in(data))


def test_fold_in_recovers_from_crashes(spark, quirky, tmp_path, output):
    feed = Feed(quirky, "play_updates", tmp_path / "input")
    assert_rows(
        feed.run_with_stops(models.stream_fold_in, spark, output), dense.fold_in(quirky)
    )


def test_model_refresh(spark, data):
    model = models.stream_model_refresh(spark, data.folder)
    assert_refreshed(model, data, [data.rows("play_updates")])


def test_model_refresh_recovers_from_crashes(spark, quirky, tmp_path, output):
    feed = Feed(quirky, "play_updates", tmp_path / "input")
    model = feed.run_with_stops(models.stream_model_refresh, spark, output)
    assert_refreshed(model, quirky, [rows.to_pylist() for rows in feed.deliveries])


def assert_refreshed(model, data, batches):
    x, y, updates, latest, last_batch_ids = data.x.copy(), data.y.copy(), [], {}, {}
    for batch_id, rows in enumerate(batches):
        updates += rows
        previous, latest = latest, dense.get_latest_updates(updates)
        changed = data.matrix(
            {pair: 1.0 for pair in latest if latest[pair] != previous.get(pair)}
        )
        users, songs = (
            np.unique(indices) for indices in np.nonzero(dense.has_cell(changed))
        )
        updated_counts = {pair: row["play_count"] for pair, row in latest.items()}
        counts = data.matrix(data.heard | updated_counts)
        weights = counts * dense.alpha(counts)
        loss_before = dense.implicit_loss(weights, x, y)
        y[songs] = dense.solve_implicit(weights.T[songs], x)
        x[users] = dense.solve_implicit(weights[users], y)
        assert dense.implicit_loss(weights, x, y) <= loss_before
        last_batch_ids |= {("user", data.users[i]): batch_id for i in users}
        last_batch_ids |= {("song", data.songs[i]): batch_id for i in songs}

    expected = []
    for side, ids, vectors in (("user", data.users, x), ("song", data.songs, y)):
        stored_ids = {row[f"{side}_id"] for row in data.rows(f"{side}_vectors")}
        for key, vector in zip(ids, vectors):
            if key in stored_ids or (side, key) in last_batch_ids:
                expected.append((side, key, vector, last_batch_ids.get((side, key))))
    assert_rows(model, expected, tolerance=1e-7)


def test_least_squares(spark, data):
    assert_rows(
        regression.stream_least_squares(spark, data.folder), dense.least_squares(data)
    )


def test_least_squares_recovers_from_crashes(spark, quirky, tmp_path, output):
    feed = Feed(quirky, "labeled_points", tmp_path / "input")
    model = feed.run_with_stops(regression.stream_least_squares, spark, output)
    assert_rows(model, dense.least_squares(quirky))


def test_online_descent_scores_each_point_once(spark, data):
    progress = regression.stream_linear_descent(spark, data.folder)
    assert sum(count for (count,) in collect_rows(progress.select("points"))) == len(
        data.points[0]
    )


def test_online_descent_scores_before_updating_weights(spark, quirky, tmp_path, output):
    feed = Feed(quirky, "labeled_points", tmp_path / "input")
    progress = feed.run_with_stops(regression.stream_linear_descent, spark, output)

    points, features, labels = quirky.points
    ids = np.array([point["point_id"] for point in points])
    weights, step, expected = np.zeros(32), 0, []
    for batch, rows in enumerate(feed.deliveries):
        for bucket in range(10):
            mask = np.isin(ids, rows["point_id"]) & (ids % 10 == bucket)
            x, y = features[mask], labels[mask]
            mse_before = dense.mse(x, y, weights)
            for step in range(step + 1, step + 6):
                weights = weights - (x @ weights - y) @ x / len(y) / step**0.5
            expected.append(
                (batch, bucket, len(y), mse_before, dense.mse(x, y, weights), weights)
            )
    assert_rows(progress, expected)
    assert (
        dense.mse(features, labels, weights) < 1.2 * dense.least_squares(quirky)[0][3]
    )
