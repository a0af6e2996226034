"""Streaming jobs that update a linear model as labelled points arrive."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.descent import STEP_SIZE, Step
from tastegrid.operators.linear import (
    PointSummary,
    Subsets,
    build_subset_squared_errors,
    summarise,
    filter_valid_points,
)
from tastegrid.plans.regression import WEIGHT_SCHEMA, build_weight_table
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.sources.store import Store
from tastegrid.sources.tables import FEATURES, Tables
from tastegrid.streaming.batches import FILES_PER_BATCH, process_stream

_PROGRESS_SCHEMA = (
    "batch bigint, portion int, points bigint, mse_before double, mse_after double,"
    " weights array<double>"
)


def stream_least_squares(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    width: int = FEATURES,
) -> DataFrame:
    """Maintain the exact least-squares ``model`` over all points seen so far.

    The state is one triangular factor, whose size does not grow with the number of points.
    """
    store = Store(spark, output)

    def update_model(points: DataFrame, _: int) -> None:
        summary = summarise(points, width)
        if "factor" in store.facts:
            summary += PointSummary(
                store.facts["points"], np.array(store.facts["factor"])
            )
        store.facts.update(points=summary.points, factor=summary.factor.tolist())
        store.put(model=build_weight_table(spark, summary, summary.solve()))

    process_stream(
        _read_points_stream(spark, folder, files_per_batch, width),
        store,
        update_model,
        interval,
    )
    return store.read_or_empty("model", WEIGHT_SCHEMA)


def stream_linear_descent(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    width: int = FEATURES,
    portions: int = 10,
    steps: int = 5,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Train online: score new points with the current weights, then take ``steps`` gradient steps.

    Each batch is split into ``portions`` mini-batches, so even a single large batch is mostly
    scored by a partially trained model. ``mse_before`` is always measured on unseen points. The
    ``progress`` table gets one row per mini-batch, with the updated weights.
    """
    store = Store(spark, output)

    def train_on_batch(points: DataFrame, batch_id: int) -> None:
        step = (
            Step.from_json(store.facts["step"])
            if "step" in store.facts
            else Step.origin(width)
        )
        progress_rows = []
        for portion, error in enumerate(
            build_subset_squared_errors(points, width, Subsets.folds(portions))
        ):
            if error.points:
                mse_before = error.mse(step.weights)
                for _ in range(steps):
                    step = step.advance(error, step_size)
                mse_after = error.mse(step.weights)
                progress_rows.append(
                    (
                        batch_id,
                        portion,
                        error.points,
                        mse_before,
                        mse_after,
                        step.weights,
                    )
                )
        store.facts["step"] = step.to_json()
        store.append(
            "progress", create_small_dataframe(spark, progress_rows, _PROGRESS_SCHEMA)
        )

    process_stream(
        _read_points_stream(spark, folder, files_per_batch, width),
        store,
        train_on_batch,
        interval,
    )
    return store.read_or_empty("progress", _PROGRESS_SCHEMA)


def _read_points_stream(
    spark: SparkSession, folder: str, files_per_batch: int, width: int
) -> DataFrame:
    return filter_valid_points(
        Tables(spark, folder).stream("labeled_points", files_per_batch), width
    )
