"""Jobs that fit, apply and compare linear models without an intercept.

A valid point has exactly ``width`` features and no NaN or infinite values; nulls are treated as 0.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.operators.descent import (
    MAX_ITERATIONS,
    STEP_SIZE,
    Step,
    descend,
    run_stochastic_descent,
    evaluate_step_size,
)
from tastegrid.operators.least_squares import fit_ridge_per_group
from tastegrid.operators.linear import (
    PointSummary,
    SquaredError,
    Subsets,
    mean_squared_error,
    predict_linear,
    build_squared_error,
    build_subset_squared_errors,
    summarise,
    summarise_subsets,
    filter_valid_points,
    with_predictions,
)
from tastegrid.operators.lines import get_accepted_rows, get_quarantined_lines
from tastegrid.operators.matrix import arrange
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.popularity import count_song_listeners
from tastegrid.operators.sparse_regression import WORKING_WIDTH, fit_sparse_ridge
from tastegrid.plans.inputs import load_history_cells, load_parsed_points
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.log import log
from tastegrid.runtime.scratch import materialize, new_scratch_path
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.tables import FEATURES, Tables

WEIGHT_SCHEMA = "feature int, weight double, points bigint, mse double"

_TRACE_SCHEMA = (
    "iteration int, run int, mse double, weight_length double, move_length double"
)
_PREDICTION_SCHEMA = "line_id bigint, width int, label double, prediction double"


def regression_train_from_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    width: int = FEATURES,
    iterations: int = MAX_ITERATIONS,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Train a linear model on raw comma-separated lines by gradient descent and save it.

    Reads the files at ``text`` if given, otherwise the ``point_lines`` table. Writes ``quarantine``
    and the ``model`` with its training error. The model is empty if the weights become non-finite.
    If ``width`` is 0, the most common width among the numeric lines is used.
    """
    parsed_df, width = load_parsed_points(Tables(spark, folder), text, width)
    model = _fit_gradient_descent(
        get_accepted_rows(parsed_df), width, iterations, step_size
    )
    Store(spark, output).put(
        model=model, quarantine=get_quarantined_lines(parsed_df)
    ).commit()
    return model


def regression_train_then_predict(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    iterations: int = MAX_ITERATIONS,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Train on comma-separated lines of unknown width, then score them with the saved model.

    Reads the files at ``text`` if given, otherwise the ``point_lines`` table. Uses the numeric lines
    with the most common field count, and writes that count (including the label) to the ``width``
    column of ``model`` and ``predictions``. Other lines go to ``quarantine``. If there are no valid
    points or the weights become non-finite, no model is stored and ``predictions`` is empty.
    """
    parsed_df, num_features = load_parsed_points(Tables(spark, folder), text, width=0)
    points = get_accepted_rows(parsed_df)
    width_col = F.lit(num_features + 1).alias("width")
    model = _fit_gradient_descent(points, num_features, iterations, step_size).select(
        "*", width_col
    )
    store = Store(spark, output)
    if model.isEmpty():
        store.withdraw("model")
        predictions = create_small_dataframe(spark, [], _PREDICTION_SCHEMA)
    else:
        scored_df = with_predictions(points, store.put(model=model).read("model"))
        predictions = scored_df.select("line_id", width_col, "label", "prediction")
    store.put(predictions=predictions, quarantine=get_quarantined_lines(parsed_df))
    return store.commit().read("predictions")


def linear_least_squares(
    spark: SparkSession, folder: str, width: int = FEATURES
) -> DataFrame:
    """Compute the exact minimum-norm least-squares solution in a single pass."""
    summary = summarise(_load_points(spark, folder, width), width)
    return build_weight_table(spark, summary, summary.solve())


def linear_descent_checkpointed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    width: int = FEATURES,
    iterations: int = MAX_ITERATIONS,
    step_size: float = STEP_SIZE,
    save_every: int = 10,
) -> DataFrame:
    """Run gradient descent up to ``iterations`` total, resuming from any checkpoint in ``output``.

    Checkpoints the weights, iteration and trace every ``save_every`` iterations, and again at the
    end with the ``model`` table. Returns the trace, with the ``run`` that computed each iteration.
    """
    store = Store(spark, output)
    store.require_settings(width=width, step_size=step_size)
    trace = store.facts.get("trace", [])
    run_number = store.facts.get("run", 0) + 1
    step = Step.from_json(store.facts["step"]) if trace else Step.origin(width)
    is_finished = step.iteration >= iterations or step.has_converged()
    if not is_finished or store.facts.get("model_iteration") != step.iteration:
        objective = build_squared_error(_load_points(spark, folder, width), width)
        steps = descend(
            objective, step, iterations if objective.points else 0, step_size
        )
        for step in steps:
            metrics = (
                objective.mse(step.weights),
                step.weight_length,
                step.move_length,
            )
            trace.append((step.iteration, run_number, *metrics))
            if step.iteration % save_every == 0:
                store.commit(run=run_number, step=step.to_json(), trace=trace)
        store.put(model=build_weight_table(spark, objective, step.weights))
        store.commit(
            run=run_number,
            step=step.to_json(),
            trace=trace,
            model_iteration=step.iteration,
        )
    return create_small_dataframe(spark, trace, _TRACE_SCHEMA)


def linear_descent_resume(
    spark: SparkSession, folder: str, output: str | None = None, stop_after: int = 10
) -> DataFrame:
    """Stop gradient descent early, resume it from the checkpoint and return the combined trace."""
    output = output or new_scratch_path(spark)
    linear_descent_checkpointed(spark, folder, output, iterations=stop_after)
    return linear_descent_checkpointed(spark, folder, output)


def linear_step_sweep(
    spark: SparkSession,
    folder: str,
    width: int = FEATURES,
    step_sizes: tuple[float, ...] = (0.01, 0.1, 1.0, 3.0, 10.0),
) -> DataFrame:
    """Report whether descent converges, diverges or hits the iteration limit at each step size."""
    objective = build_squared_error(_load_points(spark, folder, width), width)
    rows = (
        (size, *evaluate_step_size(objective, width, size))
        for size in step_sizes
        if objective.points
    )
    return create_small_dataframe(
        spark, rows, "step_size double, outcome string, iterations int, mse double"
    )


def linear_minibatch_descent(
    spark: SparkSession,
    folder: str,
    width: int = FEATURES,
    iterations: int = MAX_ITERATIONS,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train with mini-batch SGD, sampling a new random ``fraction`` of the points at each step.

    Sampling does not depend on the weights, so all batches are sampled and summarised in one pass.
    """
    points = _load_points(spark, folder, width)
    batches = Subsets.draws(iterations, fraction, seed)
    objective, batch_objectives = run_concurrently(
        spark,
        [
            lambda: build_squared_error(points, width),
            lambda: build_subset_squared_errors(points, width, batches),
        ],
    )
    return build_weight_table(
        spark, objective, run_stochastic_descent(batch_objectives, width).weights
    )


def linear_cross_validation(
    spark: SparkSession,
    folder: str,
    width: int = FEATURES,
    folds: int = 5,
    regs: tuple[float, ...] = (0.0001, 0.001, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Compute the k-fold cross-validation MSE of each ridge penalty from one summary per fold."""
    fold_summaries = summarise_subsets(
        _load_points(spark, folder, width), width, Subsets.folds(folds)
    )
    total_points = sum(summary.points for summary in fold_summaries)
    train_summaries = [
        sum(fold_summaries[:i] + fold_summaries[i + 1 :], PointSummary.empty(width))
        for i in range(folds)
    ]

    def compute_validation_mse(reg: float) -> float:
        errors = (
            holdout.points * holdout.mse(train.solve(reg))
            for holdout, train in zip(fold_summaries, train_summaries)
        )
        return sum(errors) / total_points

    mse_by_reg = {
        reg: compute_validation_mse(reg) for reg in sorted(regs) if total_points
    }
    best_reg = min(mse_by_reg, key=mse_by_reg.get, default=None)
    return create_small_dataframe(
        spark,
        ((reg, total_points, mse, reg == best_reg) for reg, mse in mse_by_reg.items()),
        "reg double, points bigint, validation_mse double, is_best boolean",
    )


def linear_fit_per_song(
    spark: SparkSession, folder: str, width: int = FEATURES, reg: float = 0.01
) -> DataFrame:
    """Fit one ridge model per song in a single job, even when group sizes are heavily skewed."""
    points = _load_points(spark, folder, width).where(F.col("song_id").isNotNull())
    return fit_ridge_per_group(points, "song_id", width, reg)


def linear_predict(
    spark: SparkSession, folder: str, output: str | None = None, width: int = FEATURES
) -> DataFrame:
    """Write each stored model's prediction and residual for every valid point."""
    models = Tables(spark, folder).read("linear_models")
    predictions = predict_linear(_load_points(spark, folder, width), models, width)
    return (
        Store(spark, output).put(predictions=predictions).commit().read("predictions")
    )


def linear_model_comparison(
    spark: SparkSession, folder: str, width: int = FEATURES
) -> DataFrame:
    """Rank the stored models by MSE. Duplicate models are evaluated once and share the same MSE."""
    models = Tables(spark, folder).read("linear_models")
    distinct_models = materialize(
        models.groupBy("weights").agg(F.min("model_id").alias("model_id"))
    )
    errors = mean_squared_error(
        predict_linear(_load_points(spark, folder, width), distinct_models, width)
    )
    model_metrics = models.join(
        distinct_models.join(errors, "model_id").drop("model_id"), "weights"
    )
    ranked_df = number_rows(
        model_metrics.drop("weights"), ["mse", "model_id"], "place", first=1
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def song_count_regression(
    spark: SparkSession, folder: str, reg: float = 0.01
) -> DataFrame:
    """Regress play counts of the song with the most listeners on play counts of all other songs.

    Returns the ridge weight of each feature song. The loss is within 0.1% of the optimum.
    """
    tables = Tables(spark, folder)
    cells = materialize(load_history_cells(tables))
    listener_counts = materialize(count_song_listeners(cells))
    top_song = listener_counts.orderBy(F.desc("audience"), "song_id").first()
    target_song_id = F.lit(top_song.song_id if top_song else None).cast("bigint")
    is_target = F.col("song_id") == target_song_id

    feature_songs = listener_counts.where(~is_target).select("song_id")
    feature_cells = cells.where(~is_target)
    features = arrange(
        feature_cells, "play_count", tables.listeners, feature_songs, WORKING_WIDTH
    )
    labels = cells.where(is_target).select("user_id", "play_count").toDF("id", "label")
    weights, loss = fit_sparse_ridge(features, labels, reg)
    return weights.to_frame().select(
        F.col("id").alias("song_id"),
        target_song_id.alias("target_song_id"),
        F.col("factors")[0].alias("weight"),
        F.lit(loss).alias("loss"),
    )


def build_weight_table(
    spark: SparkSession, objective: SquaredError, weights: np.ndarray
) -> DataFrame:
    """Return one row per feature, or no rows if there are no points or any weight is non-finite."""
    rows = []
    if not objective.points:
        log.warning(
            "no usable points: each needs exactly %d finite features", len(weights)
        )
    elif not np.isfinite(weights).all():
        log.warning("the weights diverged: scale the features or lower the step size")
    else:
        mse = objective.mse(weights)
        rows = [
            (feature, weight, objective.points, mse)
            for feature, weight in enumerate(weights)
        ]
    return create_small_dataframe(spark, rows, WEIGHT_SCHEMA)


def _fit_gradient_descent(
    points: DataFrame, width: int, iterations: int, step_size: float
) -> DataFrame:
    objective = build_squared_error(points, width)
    initial_step = Step.origin(width)
    *_, final_step = initial_step, *descend(
        objective, initial_step, iterations, step_size
    )
    return build_weight_table(
        points.sparkSession, objective, final_step.weights
    ).select(
        "feature",
        "weight",
        "points",
        F.lit(final_step.iteration).alias("iterations"),
        "mse",
    )


def _load_points(spark: SparkSession, folder: str, width: int) -> DataFrame:
    return filter_valid_points(Tables(spark, folder).read("labeled_points"), width)
