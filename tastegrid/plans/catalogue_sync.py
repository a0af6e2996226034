"""Sync a stored matrix and its model with the current listener and song tables.

Each store version contains ``cells`` (``user_id, song_id, play_count``), ``users`` and ``songs``
(``id, cells, factors``), and the metadata keys ``alpha`` and ``matrix``. A cell's weight is its
count times alpha. The store can be passed to any job that takes a ``model``.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import fold_in_new_ids
from tastegrid.operators.factors import union_sides
from tastegrid.operators.plays import (
    MatrixStats,
    filter_known_ids,
    get_latest_counts,
    get_latest_updates,
    compute_matrix_stats,
    upsert_cells,
    scale_counts,
)
from tastegrid.plans.inputs import PLAY_REG
from tastegrid.runtime.scratch import scratch_scope
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.stored_matrix import fingerprint
from tastegrid.sources.tables import Tables


def model_catalogue_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    reg: float = PLAY_REG,
    model: str | None = None,
) -> DataFrame:
    """Remove deleted listeners and songs from a stored model, and fold in new ones.

    An empty ``output`` is first initialised with the stored factors, or those of ``model``, and the
    history cells for their ids. The next version contains the current ids and their cells from both
    the history and the feed. Existing ids keep their factors, and new ids are solved once. Readers
    see the old version until the new one is committed. Nothing is written if inputs are unchanged.

    Returns the latest change for each id: ``side, id, outcome, old_cells, cells, factors``.
    The outcome is "kept", "added" or "removed". Removed ids have null factors.
    """
    tables = Tables(spark, folder, model=model)
    store = Store(spark, output)
    inputs = (
        tables.listeners,
        tables.songs,
        tables.read("play_counts"),
        tables.read("play_updates"),
    )
    fingerprints = run_concurrently(
        spark, [partial(fingerprint, table) for table in inputs]
    )
    with scratch_scope(spark):
        if not store.version:
            _import_model(tables, store).commit()
        if store.facts.get("inputs") != fingerprints:
            _sync_with_inputs(tables, store, ImplicitLoss(reg)).commit(
                inputs=fingerprints
            )
    previous = Store(spark, store.location, store.version - 1)
    return union_sides(
        *(
            _diff_vectors(previous.read(name), store.read(name))
            for name in ("users", "songs")
        )
    )


def _import_model(tables: Tables, store: Store) -> Store:
    users = tables.play_factors("user")
    songs = tables.play_factors("song")
    ids = users.selectExpr("id AS user_id"), songs.selectExpr("id AS song_id")
    _put_cells(store, get_latest_counts(tables.read("play_counts")), *ids)
    store.facts["rank"] = tables.rank
    return _put_vectors(store, users, songs)


def _sync_with_inputs(tables: Tables, store: Store, loss: ImplicitLoss) -> Store:
    history = tables.read("play_counts")
    feed = tables.read("play_updates")
    counts = upsert_cells(get_latest_counts(history), get_latest_updates(feed))
    stats = _put_cells(store, counts, tables.listeners, tables.songs)
    users, songs = fold_in_new_ids(
        scale_counts(store.read("cells"), stats.scale),
        ids=(tables.listeners, tables.songs),
        known=(store.read("users"), store.read("songs")),
        loss=loss,
        rank=store.facts["rank"],
    )
    return _put_vectors(store, users, songs)


def _put_cells(
    store: Store, counts: DataFrame, users: DataFrame, songs: DataFrame
) -> MatrixStats:
    cells = store.put(cells=filter_known_ids(counts, users, songs)).read("cells")
    stats = compute_matrix_stats(cells, users, songs)
    store.facts.update(alpha=stats.alpha, matrix=asdict(stats))
    return stats


def _put_vectors(store: Store, users: DataFrame, songs: DataFrame) -> Store:
    def with_cell_counts(factors: DataFrame, key: str) -> DataFrame:
        counts = store.read("cells").groupBy(key).count().toDF("id", "cells")
        return (
            factors.join(counts, "id", "left")
            .select("id", "cells", "factors")
            .fillna(0)
        )

    return store.put(
        users=with_cell_counts(users, "user_id"),
        songs=with_cell_counts(songs, "song_id"),
    )


def _diff_vectors(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = before.selectExpr("id", "cells AS old_cells").join(after, "id", "full")
    outcome = (
        F.when(F.col("old_cells").isNull(), "added")
        .when(F.col("cells").isNull(), "removed")
        .otherwise("kept")
    )
    return joined.select(
        "id", outcome.alias("outcome"), "old_cells", "cells", "factors"
    ).fillna(0)
