"""Batch inference jobs that use a saved model without the source tables or retraining.

``folder`` is the output of ``implicit_train_from_files`` or ``implicit_retrain``, which contains
the factors and their input cells. The rank is inferred from the factors.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.errors import weighted_error
from tastegrid.operators.factors import filter_by_ids, with_scores
from tastegrid.operators.matching import find_top_matches
from tastegrid.operators.plays import PAIR_KEY
from tastegrid.plans.inputs import ITERATIONS, LIST_LENGTH, PLAY_REG
from tastegrid.plans.recommendations import RECOMMENDATION_COLUMNS
from tastegrid.plans.training import implicit_train_from_files
from tastegrid.runtime.scratch import new_scratch_path
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store

_SPLITS = ("train", "validation")


def saved_model_scores(spark: SparkSession, folder: str, pairs: str) -> DataFrame:
    """Read ``user_id, song_id`` Parquet rows from ``pairs`` and add ``score`` and ``has_vectors``.

    All input rows are preserved. Pairs with a null or unknown id score 0.
    """
    return _SavedModel(spark, folder).scored(spark.read.parquet(pairs), repeats=True)


def saved_model_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the model's weighted error on the training and validation splits to ``errors``."""
    model = _SavedModel(spark, folder)
    train_metrics, validation_metrics = (
        model.scored(model.store.read(split)).agg(
            F.lit(split).alias("split"),
            F.count("*").alias("cells"),
            weighted_error(F.col("weight"), F.col("score")).alias("weighted_error"),
        )
        for split in _SPLITS
    )
    return (
        Store(spark, output)
        .put(errors=train_metrics.union(validation_metrics))
        .commit()
        .read("errors")
    )


def saved_model_lists(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Write the top ``count`` unheard songs for each listener with play history to ``lists``.

    Validation cells also count as heard. Ties are broken by ascending song id.
    """
    model = _SavedModel(spark, folder)
    heard_pairs = DataFrame.union(
        *(model.store.read(split).select(PAIR_KEY) for split in _SPLITS)
    )
    active_users = filter_by_ids(model.users, heard_pairs.select("user_id").distinct())
    recommendations = find_top_matches(
        active_users, Catalogue(model.songs, model.rank), count, heard_pairs
    )
    return (
        Store(spark, output)
        .put(lists=recommendations.toDF(*RECOMMENDATION_COLUMNS))
        .commit()
        .read("lists")
    )


def implicit_train_then_recommend(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    shape: tuple[int, ...] = (),
    rank: int = 8,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Train on all raw play-count lines, then evaluate and recommend using only the saved model.

    Takes the same input as ``implicit_train_from_files``. Writes the ``model``, ``errors`` and
    ``lists`` stores under ``output``. Returns the recommendations with a ``train_error`` column.
    """
    output = output or new_scratch_path(spark)
    model_path = f"{output}/model"
    implicit_train_from_files(
        spark,
        folder,
        model_path,
        text,
        shape,
        rank,
        iterations,
        reg,
        train_fraction=1.0,
    )
    errors, recommendations = run_concurrently(
        spark,
        [
            partial(saved_model_errors, spark, model_path, f"{output}/errors"),
            partial(saved_model_lists, spark, model_path, f"{output}/lists", count),
        ],
    )
    train_error = errors.where("split = 'train'").first().weighted_error
    return recommendations.withColumn("train_error", F.lit(train_error))


class _SavedModel:
    """The latest committed model in a training job's output store."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        if not all(name in self.store for name in ("users", "songs")):
            raise ValueError(f"{location} holds no committed model")
        self.users, self.songs = self.store.read("users"), self.store.read("songs")

    @cached_property
    def rank(self) -> int:
        first_row = self.songs.union(self.users).first()
        return len(first_row.factors) if first_row else 1

    def scored(self, pairs: DataFrame, repeats: bool = False) -> DataFrame:
        return with_scores(pairs, self.users, self.songs, self.rank, repeats)
