import numpy as np
import pytest

from tastegrid import cli
from tastegrid.plans import ingest_sql, serving
from tastegrid.plans.training import implicit_train_from_files
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import (
    assert_rows,
    collect_ranked_lists,
    collect_factor_matrix,
)


def test_recommendations_and_error_match_dense_reference(spark, data, output):
    result = serving.implicit_train_then_recommend(spark, data.folder, output)
    typed_rows = data.sql(f"{ingest_sql.TYPED_PLAY_LINES} ORDER BY line_id").to_pylist()
    accepted = (row for row in typed_rows if row["status"] == "ok")
    counts = data.matrix(
        {(row["user_id"], row["song_id"]): row["play_count"] for row in accepted}
    )
    weights = counts * dense.alpha(counts)
    played = dense.has_cell(counts)
    *_, (x, y) = dense.implicit_steps(weights, dense.svd(weights, 8)[0])

    errors = [(dense.weighted_error(weights, x, y),)] if played.any() else []
    assert_rows(result.select("train_error").distinct(), errors, tolerance=1e-4)
    recommendations = collect_ranked_lists(result.drop("train_error"))
    assert recommendations == collect_ranked_lists(
        Store(spark, f"{output}/lists").read("lists")
    )
    for user, scores, played_mask in zip(data.users, x @ y.T, played):
        recommended = dict(recommendations.pop(user, []))
        song_indices = np.searchsorted(data.songs, list(recommended))
        top_scores = np.sort(scores[~played_mask & played_mask.any()])[::-1][:10]
        assert not played_mask[song_indices].any()
        np.testing.assert_allclose(list(recommended.values()), top_scores, atol=1e-3)
        np.testing.assert_allclose(scores[song_indices], top_scores, atol=1e-3)
    assert not recommendations


def test_model_with_holdout_is_served_without_training_input(spark, tmp_path, output):
    plays_path = tmp_path / "plays.tsv"
    pairs_path = str(tmp_path / "pairs")
    plays_path.write_text("1\t1\t2\n1\t2\t1\n2\t2\t3\n3\t1\t1\n3\t3\t7\n")
    history = implicit_train_from_files(
        spark, "", output, str(plays_path), (4, 5), rank=2, iterations=1
    )
    store = Store(spark, output)
    x = collect_factor_matrix(store.read("users"), [1, 2, 3, 4], 2)
    y = collect_factor_matrix(store.read("songs"), [1, 2, 3, 4, 5], 2)

    metrics = history.where("iteration = 1").first()
    errors = [
        ("train", 4, metrics.train_error),
        ("validation", 1, metrics.validation_error),
    ]
    assert_rows(serving.saved_model_errors(spark, output), errors)

    pairs = [(1, 2), (1, 2), (9, 1), (None, 1)]
    create_small_dataframe(
        spark, pairs, "user_id bigint, song_id bigint"
    ).write.parquet(pairs_path)
    scores = [(1, 2, x[0] @ y[1], True)] * 2 + [
        (9, 1, 0.0, False),
        (None, 1, 0.0, False),
    ]
    assert_rows(serving.saved_model_scores(spark, output, pairs_path), scores)

    recommendations = collect_ranked_lists(serving.saved_model_lists(spark, output))
    songs = {
        user: [song for song, _ in entries] for user, entries in recommendations.items()
    }
    unplayed = {1: [3, 4, 5], 2: [1, 3, 4, 5], 3: [2, 4, 5]}
    assert {user: sorted(song_ids) for user, song_ids in songs.items()} == unplayed
    assert all(song_ids.index(4) < song_ids.index(5) for song_ids in songs.values())


def test_serving_requires_model_and_scoring_requires_pairs(spark, output):
    with pytest.raises(ValueError, match="no committed model"):
        serving.saved_model_lists(spark, output)
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["saved_model_scores", output])
