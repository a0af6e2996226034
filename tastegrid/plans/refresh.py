"""Jobs that refresh a stored model from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.vectors import distance, length
from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import fit_factors, fold_in_users
from tastegrid.operators.matrix import arrange
from tastegrid.operators.plays import upsert_cells, scale_counts
from tastegrid.plans.inputs import (
    ITERATIONS,
    LIST_LENGTH,
    PLAY_REG,
    load_feed_cells,
    load_weighted_history,
)
from tastegrid.plans.play_matrix import merge_feed
from tastegrid.plans.recommendations import recommend_from_model
from tastegrid.runtime.scratch import materialize, new_scratch_path
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.tables import PLAY_RANK, Tables

# Changes below this fraction of a vector's norm are floating-point noise from summation order.
_CHANGE_TOLERANCE = 1e-9


def recommendation_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    count: int = LIST_LENGTH,
    model: str | None = None,
) -> DataFrame:
    """Merge the feed, retrain, and atomically publish the new factors and recommendations.

    The cells are stored in ``output/matrix``. Whenever they or the id tables change, a new version
    of ``users``, ``songs`` and ``lists`` is committed to ``output/model``. Training warm-starts from
    the previous version, or from the stored user factors on the first run. Readers see the old
    version until the new one is complete, and reruns are idempotent.
    """
    tables = Tables(spark, folder, model=model)
    output = output or new_scratch_path(spark)
    stored_matrix = merge_feed(tables, Store(spark, f"{output}/matrix"))
    model_store = Store(spark, f"{output}/model")
    run_config = {
        "matrix": stored_matrix.store.version,
        "iterations": iterations,
        "reg": reg,
        "count": count,
    }
    if model_store.facts.get("recipe") != run_config:
        # arrange() already drops unknown listeners, so only songs need filtering here.
        cells = stored_matrix.cells_of_known_songs
        count_matrix = arrange(
            cells, "play_count", tables.listeners, tables.songs, tables.rank
        )
        matrix = count_matrix.scaled(stored_matrix.stats.scale)
        initial_factors = (
            model_store.read("users")
            if "users" in model_store
            else tables.play_factors("user")
        )
        trained_model = fit_factors(
            matrix, initial_factors, ImplicitLoss(reg), tables.rank, iterations
        )
        model_store.put(users=trained_model.users, songs=trained_model.songs)
        user_factors = model_store.read("users")
        song_factors = model_store.read("songs")
        model_store.put(
            lists=recommend_from_model(
                matrix, user_factors, song_factors, tables.rank, count
            )
        )
        model_store.commit(recipe=run_config, alpha=stored_matrix.stats.alpha)
    return model_store.read("lists")


def fold_in_listeners(
    spark: SparkSession, folder: str, output: str | None = None, reg: float = PLAY_REG
) -> DataFrame:
    """Solve factors for the feed's listeners against the stored song factors, without retraining.

    Reuses the history's alpha because the song factors were trained with it. Changed vectors are
    upserted into the output's copy of ``user_vectors``.
    """
    tables = Tables(spark, folder)
    store = Store(spark, output)

    def copy_vectors_if_missing() -> None:
        if "user_vectors" not in store:
            store.put(user_vectors=tables.read("user_vectors")).commit()

    (history, stats), feed, _ = run_concurrently(
        spark,
        [
            lambda: load_weighted_history(tables),
            lambda: materialize(load_feed_cells(tables)),
            copy_vectors_if_missing,
        ],
    )
    feed_users = materialize(
        feed.select("user_id").where(F.lit(stats.cells > 0)).distinct()
    )
    cells = scale_counts(upsert_cells(history, feed), stats.scale)
    song_factors = tables.play_factors("song")
    user_factors = fold_in_users(
        cells, feed_users, tables.songs, song_factors, ImplicitLoss(reg), PLAY_RANK
    )
    user_factors = materialize(user_factors.withColumnRenamed("id", "user_id"))
    _upsert_play_factors(store, user_factors)
    existing_users = tables.read("user_vectors").select(
        "user_id", F.lit(False).alias("is_new")
    )
    flagged_df = user_factors.join(existing_users, "user_id", "left").fillna(
        True, "is_new"
    )
    return flagged_df.select("user_id", "cells", "is_new", "factors")


def _upsert_play_factors(store: Store, user_factors: DataFrame) -> None:
    new_factors = F.col("factors")
    old_factors = F.col("play_factors")
    has_changed = old_factors.isNull() | (
        distance(new_factors, old_factors) > _CHANGE_TOLERANCE * length(new_factors)
    )
    changed_df = (
        user_factors.join(store.read("user_vectors"), "user_id", "left")
        .where(has_changed)
        .select("user_id", new_factors.alias("play_factors"), "rating_factors")
    )
    if not changed_df.isEmpty():
        store.upsert("user_vectors", changed_df, ["user_id"]).commit()
