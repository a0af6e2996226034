"""Error metrics for scored cells with ``weight`` and ``score`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numbers import floor_power_of_ten
from tastegrid.operators.lookups import join_side_lookups
from tastegrid.operators.plays import confidence
from tastegrid.runtime.scratch import materialize


def weighted_squared_error(weight: Column, score: Column) -> Column:
    """Return an observed cell's confidence-weighted squared error against a preference of 1."""
    return confidence(weight) * (1.0 - score) * (1.0 - score)


def weighted_error(weight: Column, score: Column) -> Column:
    """Average the weighted squared error by cell count, not total weight; 0 for empty input."""
    return F.coalesce(F.avg(weighted_squared_error(weight, score)), F.lit(0.0))


def sum_or_zero(value: Column) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def compute_error_by_band(scored: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate errors by power-of-ten buckets of listener and song cell counts in ``history``."""
    user_counts = history.groupBy("user_id").agg(F.count("*").alias("user_cells"))
    song_counts = materialize(
        history.groupBy("song_id").agg(F.count("*").alias("song_cells"))
    )
    bands = [
        floor_power_of_ten(F.col(f"{s}_cells")).alias(f"{s}_band")
        for s in ("user", "song")
    ]
    by_band = join_side_lookups(scored, user_counts, song_counts, "left").groupBy(bands)
    return by_band.agg(
        F.count("*").alias("cells"),
        F.avg("score").alias("mean_score"),
        weighted_error(F.col("weight"), F.col("score")).alias("weighted_error"),
    )


def compute_error_quantiles(
    scored: DataFrame, percentiles: Sequence[int], accuracy: int = 5_000
) -> DataFrame:
    """Estimate play count, score and error percentiles in one pass using mergeable sketches.

    Each estimate is an actual value from the data, with a rank error of at most
    ``cells / accuracy``.
    """
    metrics = {
        "count": F.col("play_count"),
        "score": F.col("score"),
        "error": weighted_squared_error(F.col("weight"), F.col("score")),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.percentile_approx(value, fractions, accuracy) for value in metrics.values()
    )
    return (
        scored.agg(
            F.count("*").alias("cells"),
            F.map_from_arrays(F.lit(list(metrics)), F.array(*sketches)).alias(
                "sketches"
            ),
        )
        .select("cells", F.explode("sketches").alias("measure", "estimates"))
        .select(
            "cells", "measure", F.posexplode("estimates").alias("index", "estimate")
        )
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "index"))
        .select("measure", "percentile", "cells", "estimate")
    )
