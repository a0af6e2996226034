"""Recommendation jobs. All results exclude songs that the listener has already heard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import fit_factors
from tastegrid.operators.approximate import DEFAULT_RECALL, near_top_matches
from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.explanations import explain_top_song
from tastegrid.operators.factors import (
    filter_nonzero_factors,
    normal_factors,
    filter_by_ids,
)
from tastegrid.operators.list_quality import compute_song_exposure, mark_hits
from tastegrid.operators.matching import find_top_matches, find_top_queries
from tastegrid.operators.matrix import SparseMatrix
from tastegrid.operators.plays import PAIR_KEY, get_heard_pairs
from tastegrid.operators.popularity import (
    recommend_popular_unheard,
    count_song_listeners,
)
from tastegrid.plans.inputs import (
    ITERATIONS,
    LIST_LENGTH,
    PLAY_REG,
    load_history_cells,
    history_matrix,
    build_weight_matrix,
)
from tastegrid.runtime.scratch import materialize
from tastegrid.sources.store import Store
from tastegrid.sources.tables import Tables

RECOMMENDATION_COLUMNS = ("user_id", "place", "song_id", "score")


def recommend_top_songs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int = LIST_LENGTH,
    model: str | None = None,
) -> DataFrame:
    """Write the top ``count`` unheard songs for each listener the stored model can score."""
    recommendations = recommend_from_stored_model(
        Tables(spark, folder, model=model), count
    )
    return Store(spark, output).put(lists=recommendations).commit().read("lists")


def approx_top_songs(
    spark: SparkSession,
    folder: str,
    count: int = LIST_LENGTH,
    recall: float = DEFAULT_RECALL,
    model: str | None = None,
) -> DataFrame:
    """Return each listener's approximate top unheard songs, scoring only a candidate subset."""
    user_factors, catalogue, heard_pairs = load_stored_model(
        Tables(spark, folder, model=model)
    )
    return near_top_matches(user_factors, catalogue, count, heard_pairs, recall).toDF(
        *RECOMMENDATION_COLUMNS
    )


def song_top_audience(
    spark: SparkSession, folder: str, count: int = 20, model: str | None = None
) -> DataFrame:
    """For each song, return the highest-scoring listeners who have not heard it."""
    tables = Tables(spark, folder, model=model)
    user_factors, catalogue, heard_pairs = load_stored_model(tables)
    scorable_songs = Catalogue(filter_nonzero_factors(catalogue.rows), tables.rank)
    return find_top_queries(user_factors, scorable_songs, count, heard_pairs).toDF(
        "song_id", "place", "user_id", "score"
    )


def recommendation_exposure(
    spark: SparkSession, folder: str, count: int = LIST_LENGTH, model: str | None = None
) -> DataFrame:
    """Report how often the stored model recommends each catalogue song and how high it ranks."""
    tables = Tables(spark, folder, model=model)
    return compute_song_exposure(
        recommend_from_stored_model(tables, count), tables.read("songs")
    )


def recommend_popular_fallback(
    spark: SparkSession, folder: str, count: int = LIST_LENGTH, model: str | None = None
) -> DataFrame:
    """Recommend the most popular unheard songs to listeners with missing or all-zero factors."""
    tables = Tables(spark, folder, model=model)
    heard_pairs = materialize(load_history_cells(tables).select(PAIR_KEY))
    scorable_users = filter_nonzero_factors(tables.play_factors("user")).select(
        F.col("id").alias("user_id")
    )
    cold_start_users = materialize(
        tables.listeners.join(scorable_users, "user_id", "left_anti")
    )
    return recommend_popular_unheard(
        cold_start_users, count_song_listeners(heard_pairs), heard_pairs, count
    )


def explain_recommendations(
    spark: SparkSession,
    folder: str,
    count: int = 3,
    reg: float = PLAY_REG,
    model: str | None = None,
) -> DataFrame:
    """Return the played songs that contribute most to each listener's top recommendation."""
    tables = Tables(spark, folder, model=model)
    matrix, _ = build_weight_matrix(tables, tables.rank)
    return explain_top_song(
        matrix, tables.play_factors("song"), tables.rank, reg, count
    )


def recommend_learned(
    spark: SparkSession,
    folder: str,
    rank: int = 24,
    iterations: int = ITERATIONS,
    reg: float = 30.0,
    confidence_scale: float = 10.0,
    count: int = LIST_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a ranking model on the play history and flag recommendations played in the update feed.

    The balancing alpha with weak regularisation overfits the observed cells. Log-scaled weights
    with stronger regularisation generalise much better.
    """
    tables = Tables(spark, folder)
    matrix = history_matrix(tables, confidence_scale * F.log1p("play_count"), rank)
    initial_factors = normal_factors(tables.listeners, "user", rank, seed)
    model = fit_factors(matrix, initial_factors, ImplicitLoss(reg), rank, iterations)
    recommendations = recommend_from_model(
        matrix, model.users, model.songs, rank, count
    )
    return mark_hits(recommendations, get_heard_pairs(tables.read("play_updates")))


def load_stored_model(tables: Tables) -> tuple[DataFrame, Catalogue, DataFrame]:
    """Load the nonzero user factors, the song catalogue and the user-song pairs already heard."""
    return (
        filter_nonzero_factors(tables.play_factors("user")),
        Catalogue(tables.play_factors("song"), tables.rank),
        get_heard_pairs(tables.read("play_counts")),
    )


def recommend_from_stored_model(tables: Tables, count: int) -> DataFrame:
    """Return the stored model's top ``count`` recommendations per listener."""
    user_factors, catalogue, heard_pairs = load_stored_model(tables)
    return find_top_matches(user_factors, catalogue, count, heard_pairs).toDF(
        *RECOMMENDATION_COLUMNS
    )


def recommend_from_model(
    matrix: SparseMatrix, users: DataFrame, songs: DataFrame, rank: int, count: int
) -> DataFrame:
    """Recommend from the given factors, limited to listeners and songs with cells in ``matrix``."""
    active_users, heard_pairs = matrix.as_queries(users)
    played_songs = materialize(filter_by_ids(songs, matrix.played_songs()))
    return find_top_matches(
        active_users, Catalogue(played_songs, rank), count, heard_pairs
    ).toDF(*RECOMMENDATION_COLUMNS)
