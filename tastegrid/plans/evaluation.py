"""Jobs that evaluate the stored play model. Missing factor vectors are treated as zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.errors import (
    compute_error_by_band,
    compute_error_quantiles,
    weighted_error,
)
from tastegrid.operators.factors import filter_by_ids, with_scores
from tastegrid.operators.list_quality import compute_ranking_metrics
from tastegrid.operators.matching import compute_percentile_ranks, find_top_matches
from tastegrid.operators.plays import PAIR_KEY, get_latest_updates, scale_counts
from tastegrid.operators.popularity import (
    recommend_popular_unheard,
    count_song_listeners,
)
from tastegrid.plans.inputs import (
    LIST_LENGTH,
    PLAY_REG,
    load_new_cells,
    build_weight_matrix,
    load_weighted_history,
)
from tastegrid.plans.recommendations import RECOMMENDATION_COLUMNS, load_stored_model
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.scratch import materialize
from tastegrid.sources.tables import Tables


def implicit_weighted_error(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Compute the weighted error on the history and new feed pairs, with a zero-model baseline."""
    tables = Tables(spark, folder, model=model)
    history, stats = load_weighted_history(tables)
    validation = scale_counts(load_new_cells(tables, history), stats.scale)

    def evaluate_split(split: str, cells: DataFrame) -> DataFrame:
        return _score_cells(tables, cells).agg(
            F.lit(split).alias("split"),
            F.count("*").alias("cells"),
            weighted_error(F.col("weight"), F.col("score")).alias("weighted_error"),
            weighted_error(F.col("weight"), F.lit(0.0)).alias("zero_model_error"),
        )

    errors = evaluate_split("train", history).union(
        evaluate_split("validation", validation)
    )
    return errors.where(F.lit(stats.cells > 0))


def implicit_full_loss(
    spark: SparkSession, folder: str, reg: float = PLAY_REG, model: str | None = None
) -> DataFrame:
    """Break down the training loss into observed pairs, unobserved pairs and the L2 penalty."""
    tables = Tables(spark, folder, model=model)
    matrix, _ = build_weight_matrix(tables, tables.rank)
    song_factors = matrix.panel(tables.play_factors("song"), tables.rank)
    metrics = matrix.measure(
        song_factors, ImplicitLoss(reg), tables.play_factors("user")
    )
    return create_small_dataframe(
        spark,
        [(metrics.cell_loss, metrics.empty_loss, metrics.penalty, metrics.loss)],
        "cell_loss double, empty_loss double, penalty double, loss double",
    )


def error_by_activity(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Compute the error on new feed pairs, grouped by listener and song activity band.

    A band is the number of history cells rounded down to a power of ten, or 0 if there are none.
    """
    tables = Tables(spark, folder, model=model)
    history, stats = load_weighted_history(tables)
    validation = scale_counts(load_new_cells(tables, history), stats.scale)
    return compute_error_by_band(_score_cells(tables, validation), history).where(
        F.lit(stats.cells > 0)
    )


def approx_error_quantiles(
    spark: SparkSession,
    folder: str,
    percentiles: tuple[int, ...] = (1, 25, 50, 75, 90, 99),
    model: str | None = None,
) -> DataFrame:
    """Estimate quantiles of per-cell counts, scores and errors, as a mean can hide their spread."""
    tables = Tables(spark, folder, model=model)
    cells, _ = load_weighted_history(tables)
    return compute_error_quantiles(_score_cells(tables, cells), percentiles)


def ranking_metrics(
    spark: SparkSession, folder: str, count: int = LIST_LENGTH, model: str | None = None
) -> DataFrame:
    """Evaluate model recommendations and a popularity baseline on the feed's first-time plays."""
    tables = Tables(spark, folder, model=model)
    users, songs, history_pairs = load_stored_model(tables)
    history_pairs = materialize(history_pairs)
    relevant_pairs = materialize(
        _get_relevant_pairs(tables, users, history_pairs).select(PAIR_KEY)
    )
    eval_users = materialize(relevant_pairs.select("user_id").distinct())
    catalogue = songs.rows.select(F.col("id").alias("song_id"))
    listener_counts = materialize(
        catalogue.join(count_song_listeners(history_pairs), "song_id", "left").fillna(0)
    )

    def evaluate_method(method: str, recs: DataFrame) -> DataFrame:
        return compute_ranking_metrics(recs, relevant_pairs, count).select(
            F.lit(method).alias("method"), "*"
        )

    model_recs = find_top_matches(
        filter_by_ids(users, eval_users), songs, count, history_pairs
    ).toDF(*RECOMMENDATION_COLUMNS)
    popularity_recs = recommend_popular_unheard(
        eval_users, listener_counts, history_pairs, count
    )
    return evaluate_method("model", model_recs).union(
        evaluate_method("popularity", popularity_recs)
    )


def mean_percentile_rank(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Compute the mean percentile rank of each listener's new plays, from 0 (best) to 1 (worst)."""
    tables = Tables(spark, folder, model=model)
    users, songs, history_pairs = load_stored_model(tables)
    history_pairs = materialize(history_pairs)
    relevant_pairs = _get_relevant_pairs(tables, users, history_pairs).select(
        *PAIR_KEY, "score", "play_count"
    )
    target_pairs = materialize(relevant_pairs.toDF("id", "other_id", "score", "weight"))
    ranks = compute_percentile_ranks(users, songs, history_pairs, target_pairs)
    return ranks.toDF("user_id", "played", "total_count", "mean_percentile")


def _score_cells(tables: Tables, cells: DataFrame) -> DataFrame:
    return with_scores(
        cells, tables.play_factors("user"), tables.play_factors("song"), tables.rank
    )


def _get_relevant_pairs(
    tables: Tables, users: DataFrame, history_pairs: DataFrame
) -> DataFrame:
    """Return the feed pairs that the model could have recommended, with their counts and scores."""
    new_pairs = get_latest_updates(tables.read("play_updates")).join(
        history_pairs, PAIR_KEY, "left_anti"
    )
    songs = tables.play_factors("song")
    return with_scores(new_pairs, users, songs, tables.rank).where("has_vectors")
