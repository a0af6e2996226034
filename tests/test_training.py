from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tastegrid.kernels.ridge import solve_rows
from tastegrid.operators import numbering
from tastegrid.operators.matrix import histories
from tastegrid.operators.plays import PAIR_KEY
from tastegrid.plans import ingest_sql, training
from tastegrid.plans.evaluation import implicit_weighted_error
from tastegrid.plans.recommendations import recommend_top_songs
from tastegrid.plans.vectors import score_pairs
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import (
    assert_rows,
    cells_of,
    collect_ranked_lists,
    collect_factor_matrix,
    collect_rows,
)
from tests.support.crashes import Crash, crash_at_commit


def test_train_from_files_matches_dense_reference(spark, data, output):
    history = training.implicit_train_from_files(spark, data.folder, output)
    assert_trained(history, Store(spark, output), data, rank=40, iterations=5)


def test_train_from_files_reads_text_and_resumes_after_crashes(
    spark, quirky, tmp_path, output
):
    lines = sorted(quirky.rows("play_lines"), key=lambda row: row["line_id"])
    plays_path = tmp_path / "plays.tsv"
    plays_path.write_bytes("".join(f"{row['line']}\n" for row in lines).encode())

    def run_training():
        return training.implicit_train_from_files(
            spark, quirky.folder, output, str(plays_path), rank=6, iterations=3
        )

    for commit, expected_iterations in ((2, []), (3, [0, 1])):
        with crash_at_commit(commit), pytest.raises(Crash):
            run_training()
        saved_history = Store(spark, output).facts.get("history", [])
        assert [entry["iteration"] for entry in saved_history] == expected_iterations
    history = run_training()

    store = Store(spark, output)
    assert_trained(history, store, quirky, rank=6, iterations=3)
    assert (
        store.read("train").inputFiles()
        == Store(spark, output, 1).read("train").inputFiles()
    )
    assert_rows(run_training(), collect_rows(history))
    assert Store(spark, output).version == store.version


def test_train_from_files_requires_only_text_file_and_shape(spark, tmp_path, output):
    plays_path = tmp_path / "plays.tsv"
    plays_path.write_text(
        "1\t1\t2\n1\t2\t1\n2\t2\t3\n2\t3\t0\n3\t1\t1\n3\t3\t7\n4\t1\t-2\n5\t1\t1\n"
    )
    history = training.implicit_train_from_files(
        spark,
        str(tmp_path),
        output,
        str(plays_path),
        shape=(4, 3),
        rank=2,
        iterations=1,
    )
    split_sizes = history.select(
        "iteration", "alpha", "train_cells", "validation_cells"
    )
    assert_rows(split_sizes, [(0, 0.5, 4, 1), (1, 0.5, 4, 1)])
    store = Store(spark, output)
    assert not collect_factor_matrix(store.read("users"), [1, 2, 3, 4], 2)[3].any()
    assert_rows(store.read("quarantine"), [(8, "plays.tsv", "unknown_id", "5\t1\t1")])


def test_solves_users_once_per_iteration_and_writes_lines_once(
    spark, tmp_path, output, monkeypatch
):
    solved_row_count = spark.sparkContext.accumulator(0)
    written_columns = []

    def spy_solve_rows(rows, *args):
        solved_row_count.add(rows.height)
        return solve_rows(rows, *args)

    def spy_write_parquet(writer, path):
        written_columns.append(writer._df.columns)
        original_write_parquet(writer, path)

    original_write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(histories, "solve_rows", spy_solve_rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    monkeypatch.delattr(numbering, "freeze_partitions")
    plays_path = tmp_path / "plays.tsv"
    plays_path.write_text(
        "".join(f"{1 + n % 9}\t{1 + n % 7}\t{1 + n}\n" for n in range(30))
    )
    training.implicit_train_from_files(
        spark, "", output, str(plays_path), shape=(9, 7), rank=2
    )
    assert solved_row_count.value == 5 * 9
    assert (
        sum(
            "line" in columns and "reason" not in columns for columns in written_columns
        )
        == 1
    )


def test_trained_model_supports_scoring_recommendations_and_warm_start(
    spark, quirky, tmp_path, output
):
    plays_path = tmp_path / "plays.tsv"
    plays_path.write_text(
        "".join(f"{user}\t{song}\t{n}\n" for (user, song), n in quirky.heard.items())
    )
    training.implicit_train_from_files(
        spark, quirky.folder, output, str(plays_path), rank=8, iterations=1
    )
    store = Store(spark, output)
    x = collect_factor_matrix(store.read("users"), quirky.users, 8)
    y = collect_factor_matrix(store.read("songs"), quirky.songs, 8)
    scores = dict(zip(product(quirky.users, quirky.songs), (x @ y.T).ravel()))

    for *pair, score in collect_rows(
        score_pairs(spark, quirky.folder, output).select(*PAIR_KEY, "score")
    ):
        assert score == pytest.approx(scores.get(tuple(pair), 0.0))
    for user, recommendations in collect_ranked_lists(
        recommend_top_songs(spark, quirky.folder, model=output)
    ).items():
        unplayed_scores = [
            scores[user, song]
            for song in quirky.songs
            if (user, song) not in quirky.heard
        ]
        assert [score for _, score in recommendations] == pytest.approx(
            sorted(unplayed_scores)[::-1][:10]
        )
    errors = implicit_weighted_error(spark, quirky.folder, output).where(
        "split = 'train'"
    )
    assert_rows(
        errors.select("weighted_error"), [(dense.weighted_error(quirky.weights, x, y),)]
    )

    history = training.implicit_fit_checkpointed(
        spark, quirky.folder, iterations=1, model=output, train_fraction=0.8
    )
    splits = (cells_of(store.read(name), "weight") for name in ("train", "validation"))
    train, validation = map(quirky.matrix, splits)
    (next_factors,) = dense.implicit_steps(train, x, 1)
    assert history.first().validation_error == pytest.approx(
        dense.weighted_error(validation, *next_factors)
    )
    with pytest.raises(ValueError, match="no committed model"):
        score_pairs(spark, quirky.folder, str(tmp_path))


def assert_trained(history, store, data, rank, iterations):
    parsed_rows = data.sql(
        f"{ingest_sql.TYPED_PLAY_LINES} ORDER BY line_id"
    ).to_pylist()
    valid_rows = (row for row in parsed_rows if row["status"] == "ok")
    counts = data.matrix(
        {(row["user_id"], row["song_id"]): row["play_count"] for row in valid_rows}
    )
    alpha = dense.alpha(counts)
    num_cells = dense.has_cell(counts).sum()
    train, validation = (
        data.matrix(cells_of(store.read(s), "weight")) for s in ("train", "validation")
    )
    np.testing.assert_allclose(np.fmax(train, validation), alpha * counts)
    split_sizes = (dense.has_cell(train).sum(), dense.has_cell(validation).sum())
    assert split_sizes == (num_cells * 4 // 5, num_cells - num_cells * 4 // 5)
    assert store.facts["matrix"]["cells"] == num_cells
    num_invalid = sum(
        row["status"] in ("malformed", "unknown_id") for row in parsed_rows
    )
    assert store.read("quarantine").count() == num_invalid
    if not num_cells:
        assert history.isEmpty()
        return

    u, singular_values, v = dense.svd(train, rank)
    steps = [(u, v * singular_values), *dense.implicit_steps(train, u, iterations)]
    expected = []
    for iteration, (x, y) in enumerate(steps):
        errors = (
            dense.weighted_error(train, x, y),
            dense.weighted_error(validation, x, y),
        )
        expected.append(
            (iteration, alpha, *split_sizes, *errors, dense.implicit_loss(train, x, y))
        )
    assert_rows(history, expected, tolerance=1e-5)
    timed_history = store.read("history").where("seconds > 0")
    assert_rows(timed_history.select(history.columns), collect_rows(history))
    user_factors = collect_factor_matrix(store.read("users"), data.users, rank)
    song_factors = collect_factor_matrix(store.read("songs"), data.songs, rank)
    np.testing.assert_allclose(user_factors @ song_factors.T, x @ y.T, atol=1e-3)


def test_resumed_fit_matches_uninterrupted_fit(spark, data):
    expected = [
        (
            iteration,
            1 if iteration <= 2 else 2,
            dense.weighted_error(data.weights, x, y),
            dense.implicit_loss(data.weights, x, y),
        )
        for iteration, (x, y) in enumerate(
            dense.implicit_steps(data.weights, data.x), 1
        )
    ]
    assert_rows(training.implicit_fit_resume(spark, data.folder), expected)


def test_uncommitted_iteration_is_recomputed_on_resume(spark, quirky, output):
    with crash_at_commit(2), pytest.raises(Crash):
        training.implicit_fit_checkpointed(spark, quirky.folder, output, iterations=2)
    steps = dense.implicit_steps(quirky.weights, quirky.x, 2)
    expected = [
        (n, n, dense.implicit_loss(quirky.weights, *factors))
        for n, factors in enumerate(steps, 1)
    ]

    for _ in range(2):
        history = training.implicit_fit_checkpointed(
            spark, quirky.folder, output, iterations=2
        )
        assert_rows(history.drop("train_error"), expected)
        assert Store(spark, output).version == 3
    with pytest.raises(ValueError, match="was started with"):
        training.implicit_fit_checkpointed(spark, quirky.folder, output, reg=5.0)
