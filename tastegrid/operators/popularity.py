"""Popularity-based recommendations that exclude songs a user has already heard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.lookups import look_up
from tastegrid.operators.matching import top_k_per_group
from tastegrid.operators.numbering import number_rows
from tastegrid.runtime.limits import Limits
from tastegrid.runtime.scratch import materialize


def count_song_listeners(pairs: DataFrame) -> DataFrame:
    """Count listeners per song as ``song_id, audience``. The input pairs must be distinct."""
    return pairs.groupBy("song_id").agg(F.count("*").alias("audience"))


def recommend_popular_unheard(
    users: DataFrame, listener_counts: DataFrame, heard_pairs: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unheard songs as ``user_id, place, song_id, audience``.

    For a user who has heard h songs, only the h + k most popular are candidates, so the cost scales
    with the number of heard pairs rather than users times songs. Ties go to the lower song id.
    """
    ranked_songs = number_rows(
        listener_counts, [F.desc("audience"), "song_id"], "position"
    )
    num_songs = ranked_songs.count()

    user_history = materialize(look_up(heard_pairs, users, "user_id", "left_semi"))
    heard_positions = look_up(user_history, ranked_songs, "song_id", size=num_songs)
    max_positions = (
        heard_positions.select("user_id")
        .union(users)
        .groupBy("user_id")
        .agg((F.count("*") + k - 2).alias("last"))
    )
    # Generate positions in bounded chunks and repartition them to avoid skew from heavy users.
    chunk_size = F.lit(Limits.of(users.sparkSession).tile_rows)
    chunks = max_positions.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", chunk_size))
    )
    chunk_end = F.least(F.col("first") + chunk_size - 1, "last")
    candidates = chunks.repartition("user_id", "first").select(
        "user_id", F.explode(F.sequence("first", chunk_end)).alias("position")
    )
    unheard = candidates.join(
        heard_positions.hint("merge"), ["user_id", "position"], "left_anti"
    )
    top_positions = top_k_per_group(unheard, "user_id", ["position"], k)
    recommendations = look_up(top_positions, ranked_songs, "position", size=num_songs)
    return recommendations.select("user_id", "place", "song_id", "audience")
