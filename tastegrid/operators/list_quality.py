"""Evaluation metrics for recommendation lists with columns ``user_id, place, song_id``."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.plays import PAIR_KEY


def mark_hits(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Add a ``hit`` flag for recommendations found in the distinct ``relevant`` pairs."""
    joined_df = recs.join(
        relevant.select(*PAIR_KEY, F.lit(True).alias("hit")), PAIR_KEY, "left"
    )
    return joined_df.select(*recs.columns, F.col("hit").isNotNull().alias("hit"))


def compute_ranking_metrics(recs: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``k`` over users with relevant songs.

    Returns a single row, with the number of such users in ``users``.
    """
    ideal_dcg_by_rank = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    user_metrics = (
        relevant.join(recs.select(*PAIR_KEY, "place").hint("merge"), PAIR_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("relevant"),
            F.count("place").alias("hits"),
            F.sum(F.coalesce(1 / F.log2(F.col("place") + 1), F.lit(0.0))).alias("gain"),
        )
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcg_by_rank), F.least("relevant", F.lit(k)).cast("int")
    )
    return user_metrics.agg(
        F.count("*").alias("users"),
        F.avg(F.col("hits") / k).alias(f"precision_at_{k}"),
        F.avg(F.col("hits") / F.col("relevant")).alias(f"recall_at_{k}"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def compute_song_exposure(recs: DataFrame, songs: DataFrame) -> DataFrame:
    """Add the exposure metrics ``lists``, ``first_places`` and ``mean_place`` to ``songs``."""
    exposure_df = recs.groupBy("song_id").agg(
        F.count("*").alias("lists"),
        F.count_if(F.col("place") == 1).alias("first_places"),
        F.avg("place").alias("mean_place"),
    )
    return songs.join(exposure_df, "song_id", "left").fillna(
        0, ["lists", "first_places"]
    )
