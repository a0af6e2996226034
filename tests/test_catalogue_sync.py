from collections import Counter
from pathlib import Path

import pytest

from tastegrid.plans.catalogue_sync import model_catalogue_sync
from tastegrid.sources.store import Store
from tests.support import dense
from tests.support.compare import assert_rows, cells_of
from tests.support.crashes import Crash, crash_at_commit
from tests.support.odd_tables import copy_tables

SIDES = ("user", "song")


@pytest.mark.unbroadcast
def test_sync_folds_in_new_ids_and_removes_deleted_ids(spark, data, output):
    report = model_catalogue_sync(spark, data.folder, output)
    assert_synced(report, Store(spark, output), data, *get_initial_state(data))
    assert (
        cells_of(Store(spark, output, 1).read("cells"), "play_count")
        == get_initial_state(data)[1]
    )


def test_sync_is_atomic_and_idempotent(spark, quirky, tmp_path, output):
    with crash_at_commit(2), pytest.raises(Crash):
        model_catalogue_sync(spark, quirky.folder, output)
    assert (
        cells_of(Store(spark, output).read("cells"), "play_count")
        == get_initial_state(quirky)[1]
    )
    report = model_catalogue_sync(spark, quirky.folder, output)
    state = assert_synced(
        report, Store(spark, output), quirky, *get_initial_state(quirky)
    )

    transforms = {
        "songs": lambda rows: rows[5:],
        "listeners": lambda rows: [*rows[9:], (1_000, None)],
    }
    updated_data = dense.Dataset(
        copy_tables(quirky.folder, tmp_path / "later", **transforms)
    )
    model_catalogue_sync(spark, updated_data.folder, output)
    files = set(Path(output).rglob("*"))
    report = model_catalogue_sync(spark, updated_data.folder, output)
    assert_synced(report, Store(spark, output), updated_data, *state)
    assert Store(spark, output).version == 3 and set(Path(output).rglob("*")) == files


def get_initial_state(data):
    vectors = {
        side: {
            row[f"{side}_id"]: row["play_factors"]
            for row in data.rows(f"{side}_vectors")
        }
        for side in SIDES
    }
    return vectors, between(data.heard, vectors)


def between(cells, ids):
    return {
        (u, s): n
        for (u, s), n in cells.items()
        if u in ids["user"] and s in ids["song"]
    }


def assert_synced(report, store, data, old_vectors, old_cells):
    def restore_existing_vectors(side, ids, factors):
        for index, identifier in enumerate(ids):
            factors[index] = old_vectors[side].get(identifier, factors[index])
        return factors

    counts = data.matrix(data.heard | data.feed)
    weights = counts * dense.alpha(counts)
    x = restore_existing_vectors("user", data.users, 0 * data.x)
    y = restore_existing_vectors("song", data.songs, dense.solve_implicit(weights.T, x))
    x = restore_existing_vectors("user", data.users, dense.solve_implicit(weights, y))
    vectors = {"user": dict(zip(data.users, x)), "song": dict(zip(data.songs, y))}
    cells = between(data.heard | data.feed, vectors)
    expected = []
    for axis, side in enumerate(SIDES):
        old, new = old_vectors[side], vectors[side]
        old_counts, new_counts = (
            Counter(pair[axis] for pair in snapshot) for snapshot in (old_cells, cells)
        )
        for i in old | new:
            outcome = "added" if i not in old else "kept" if i in new else "removed"
            expected.append(
                (side, i, outcome, old_counts[i], new_counts[i], new.get(i))
            )
        assert_rows(store.read(f"{side}s"), [(i, new_counts[i], new[i]) for i in new])
    assert_rows(report, expected)
    assert cells_of(store.read("cells"), "play_count") == cells
    assert (store.facts["alpha"] or 0.0) == pytest.approx(dense.alpha(counts))
    return vectors, cells
