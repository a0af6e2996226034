"""Jobs that generate or apply factor vectors without training."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED, normal_vector, uniform_vector
from tastegrid.operators.factors import (
    OPPOSITE_SIDE,
    gram_matrix,
    union_sides,
    with_scores,
)
from tastegrid.operators.plays import PAIR_KEY
from tastegrid.plans.inputs import history_matrix
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.tables import PLAY_RANK, RATING_RANK, Tables


def random_start_vectors(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample initial vectors for every listener and song: normal for plays, uniform for ratings.

    Each vector is deterministic given the seed, the side and the id.
    """
    tables = Tables(spark, folder)
    return union_sides(tables.listeners.toDF("id"), tables.songs).withColumns(
        {
            "normal_factors": normal_vector(
                PLAY_RANK, seed, F.col("side"), F.col("id")
            ),
            "uniform_factors": uniform_vector(
                RATING_RANK, seed, F.col("side"), F.col("id")
            ),
        }
    )


def factor_gram_matrix(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return the Gram matrix entries of each side's stored play vectors, used by every solve."""
    tables = Tables(spark, folder, model=model)
    grams = run_concurrently(
        spark,
        [
            partial(gram_matrix, tables.play_factors(side), tables.rank)
            for side in OPPOSITE_SIDE
        ],
    )
    rows = (
        (side, i, j, value)
        for side, gram in zip(OPPOSITE_SIDE, grams)
        for (i, j), value in np.ndenumerate(gram)
    )
    return create_small_dataframe(
        spark, rows, "side string, i int, j int, product_sum double"
    )


def project_play_matrix(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Build listener and song profiles as play-count-weighted sums of the other side's vectors."""
    tables = Tables(spark, folder, model=model)
    matrix = history_matrix(tables, F.col("play_count"), tables.rank)
    songs, song_profiles, song_totals = run_concurrently(
        spark,
        [
            partial(matrix.panel, tables.play_factors("song"), tables.rank),
            partial(matrix.transposed_times, tables.play_factors("user"), tables.rank),
            partial(matrix.column_panel, F.sum("value")),
        ],
    )
    # Append 1 to every song vector so the product also yields each listener's total play count.
    user_profiles = matrix.times(
        songs.map_rows(lambda rows: np.column_stack([rows, np.ones(len(rows))]))
    )
    return (
        union_sides(user_profiles, song_profiles.beside(song_totals).to_frame())
        .withColumn("total_count", F.get("factors", tables.rank))
        .where(F.col("total_count") > 0)
        .select(
            "side",
            "id",
            "total_count",
            F.slice("factors", 1, tables.rank).alias("profile"),
        )
    )


def score_pairs(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Score the user-song pair of each distinct ``play_updates`` row with the stored model."""
    tables = Tables(spark, folder, model=model)
    pairs = tables.read("play_updates").select("update_id", *PAIR_KEY).distinct()
    users = tables.play_factors("user")
    songs = tables.play_factors("song")
    return with_scores(pairs, users, songs, tables.rank, repeats=True)
