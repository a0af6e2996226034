"""Explain a recommendation by decomposing its score over the songs the listener has played.

A listener's optimal vector is ``B^-1 sum((1 + w) y)`` over their cells, so a cell contributes
``(1 + w) y . B^-1 z`` to a song with vector ``z`` (Hu, Koren and Volinsky, ICDM 2008, section 5).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.ridge import ImplicitLoss, Loss
from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.factors import (
    filter_nonzero_factors,
    filter_by_ids,
    with_scores,
)
from tastegrid.operators.lookups import look_up
from tastegrid.operators.matching import top_k_per_group, find_top_matches
from tastegrid.operators.matrix import SparseMatrix, arrange
from tastegrid.operators.plays import PAIR_KEY, confidence
from tastegrid.runtime.scratch import materialize

_RECOMMENDED_SENTINEL = -1.0


class _ExplanationLoss(Loss):
    """Loss for solving ``B x = z``, with the listener's ``B`` and the recommended song's ``z``."""

    def terms(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_recommended = values == _RECOMMENDED_SENTINEL
        return np.where(is_recommended, 0.0, values), is_recommended.astype(float)


def explain_top_song(
    matrix: SparseMatrix, song_factors: DataFrame, rank: int, reg: float, k: int
) -> DataFrame:
    """Find the ``k`` played songs that contribute most to each listener's top unplayed song.

    Returns ``user_id, place, song_id, score, heard_song_id, contribution``. Listeners whose songs
    all have zero vectors are omitted.
    """
    panel = matrix.panel(song_factors, rank)
    users, played = matrix.as_queries(
        matrix.solve_users(panel, ImplicitLoss(reg)).drop("cells")
    )
    top_songs = find_top_matches(users, Catalogue(panel.to_frame(), rank), 1, played)

    cells = matrix.cells
    nonzero_songs = filter_nonzero_factors(song_factors).select(
        F.col("id").alias("song_id")
    )
    eligible_users = (
        look_up(cells, nonzero_songs, "song_id", "left_semi")
        .select("user_id")
        .distinct()
    )
    top_songs = materialize(
        filter_by_ids(top_songs, eligible_users).drop("place").toDF(*PAIR_KEY, "score")
    )

    augmented_cells = cells.union(
        top_songs.select(*PAIR_KEY, F.lit(_RECOMMENDED_SENTINEL))
    )
    augmented = arrange(augmented_cells, "value", matrix.users, matrix.songs, rank)
    influence = augmented.solve_users(
        augmented.panel(song_factors, rank), _ExplanationLoss(reg)
    )
    contributions = with_scores(
        cells, influence.hint("merge"), song_factors, rank
    ).select(
        "user_id",
        F.col("song_id").alias("heard_song_id"),
        (confidence(F.col("value")) * F.col("score")).alias("contribution"),
    )
    order_by = [F.desc("contribution"), "heard_song_id"]
    explanations = top_k_per_group(contributions, "user_id", order_by, k).join(
        top_songs, "user_id"
    )
    return explanations.select(
        "user_id", "place", "song_id", "score", "heard_song_id", "contribution"
    )
