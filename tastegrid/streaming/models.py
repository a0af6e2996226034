"""Streaming jobs that update factor vectors between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import fold_in_users
from tastegrid.operators.factors import union_sides
from tastegrid.operators.plays import get_latest_updates, scale_counts
from tastegrid.plans.inputs import PLAY_REG, open_matrix
from tastegrid.runtime.scratch import materialize
from tastegrid.sources.store import Store
from tastegrid.sources.stored_matrix import fingerprint
from tastegrid.sources.tables import Tables
from tastegrid.streaming.batches import FILES_PER_BATCH, process_stream
from tastegrid.streaming.live_model import LiveModel


def stream_fold_in(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    reg: float = PLAY_REG,
    model: str | None = None,
) -> DataFrame:
    """Refresh a listener's vector against the stored song vectors whenever their cells change.

    Alpha is fixed at the history's value. Each batch commits ``cells`` and ``vectors`` atomically.
    If the history, ids, song vectors or ``reg`` have changed since the last run, the job first
    re-solves every listener seen in the feed.
    """
    tables = Tables(spark, folder, model=model)
    store = Store(spark, output)
    matrix = open_matrix(tables, store)
    song_factors = tables.play_factors("song")

    def solve_users(changes: DataFrame) -> DataFrame:
        has_alpha = F.lit(matrix.history_stats.cells > 0)
        users = materialize(changes.select("user_id").where(has_alpha).distinct())
        cells = scale_counts(matrix.cells_of(users), matrix.history_stats.scale)
        vectors = fold_in_users(
            cells, users, tables.songs, song_factors, ImplicitLoss(reg), tables.rank
        )
        return vectors.withColumnRenamed("id", "user_id")

    def refresh_vectors(updates: DataFrame, _: int) -> None:
        if (changes := matrix.merge(get_latest_updates(updates))) is not None:
            store.upsert("vectors", solve_users(changes), ["user_id"])

    input_signature = {
        **store.facts["inputs"],
        "song_vectors": fingerprint(song_factors),
        "reg": reg,
    }
    if store.facts.setdefault("recipe", input_signature) != input_signature:
        store.put(vectors=solve_users(matrix.cells.where("is_streamed"))).commit(
            recipe=input_signature
        )
    process_stream(
        tables.stream("play_updates", files_per_batch), store, refresh_vectors, interval
    )
    return store.read_or_empty(
        "vectors", "user_id bigint, cells bigint, factors array<double>"
    )


def stream_model_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    reg: float = PLAY_REG,
    model: str | None = None,
) -> DataFrame:
    """Update the stored model incrementally: re-solve each batch's songs, then its listeners.

    Each updated vector is the exact minimiser over all its cells at the current alpha, so solving
    never increases the loss. Returns the full model, with the ``batch`` that last updated each
    vector, if any. Ids no longer in the listener or song table are dropped when the job starts.
    """
    tables = Tables(spark, folder, model=model)
    store = Store(spark, output)
    store.require_settings(rank=tables.rank)
    matrix = open_matrix(tables, store)
    live_model = LiveModel(tables, matrix, reg)
    if live_model.is_stale:
        live_model.rebuild()
        store.commit()

    def refresh_model(updates: DataFrame, batch_id: int) -> None:
        if (changes := matrix.merge(get_latest_updates(updates))) is not None:
            live_model.absorb(changes, batch_id)

    process_stream(
        tables.stream("play_updates", files_per_batch), store, refresh_model, interval
    )
    return union_sides(store.read("users"), store.read("songs"))
