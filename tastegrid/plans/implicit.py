"""Jobs that fit the implicit-feedback model to all play counts.

The target score is 1 for each observed cell, with confidence 1 + weight, and 0 for every other
pair, with confidence 1. ``reg`` is the L2 regularisation strength applied to every factor entry.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import fit_factors, iterate_factors
from tastegrid.operators.factors import normal_factors, filter_by_ids
from tastegrid.operators.least_squares import describe_systems
from tastegrid.plans.inputs import (
    ITERATIONS,
    PLAY_REG,
    build_weight_matrix,
    load_weighted_history,
)
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.tables import PLAY_RANK, Tables


def implicit_solve_songs(
    spark: SparkSession, folder: str, reg: float = PLAY_REG, model: str | None = None
) -> DataFrame:
    """Solve for each song's factors, holding the stored listener factors fixed."""
    tables = Tables(spark, folder, model=model)
    matrix, _ = build_weight_matrix(tables, tables.rank)
    user_factors = tables.play_factors("user")
    cell_counts, song_factors = run_concurrently(
        spark,
        [
            partial(matrix.column_panel, F.count("*").cast("double")),
            partial(matrix.solve_songs, user_factors, ImplicitLoss(reg), tables.rank),
        ],
    )
    factors_with_counts = song_factors.beside(cell_counts).to_frame()
    return factors_with_counts.select(
        F.col("id").alias("song_id"),
        F.get("factors", tables.rank).cast("bigint").alias("cells"),
        F.slice("factors", 1, tables.rank).alias("factors"),
    )


def implicit_normal_equations(
    spark: SparkSession, folder: str, reg: float = PLAY_REG, model: str | None = None
) -> DataFrame:
    """Describe each played song's normal equations to detect ill-conditioning from huge counts."""
    tables = Tables(spark, folder, model=model)
    weights = load_weighted_history(tables)[0].withColumnRenamed("weight", "value")
    user_factors = filter_by_ids(tables.play_factors("user"), tables.listeners)
    systems = describe_systems(
        weights, user_factors, "song", ImplicitLoss(reg), tables.rank
    )
    return systems.withColumnRenamed("id", "song_id")


def implicit_solve_listeners(
    spark: SparkSession, folder: str, reg: float = PLAY_REG, model: str | None = None
) -> DataFrame:
    """Solve for each listener's factors, holding the stored song factors fixed."""
    tables = Tables(spark, folder, model=model)
    matrix, _ = build_weight_matrix(tables, tables.rank)
    song_factors = matrix.panel(tables.play_factors("song"), tables.rank)
    return matrix.solve_users(song_factors, ImplicitLoss(reg)).withColumnRenamed(
        "id", "user_id"
    )


def implicit_fit_warm_start(
    spark: SparkSession,
    folder: str,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    model: str | None = None,
) -> DataFrame:
    """Train from the stored listener factors and return the updated listener and song factors."""
    tables = Tables(spark, folder, model=model)
    matrix, _ = build_weight_matrix(tables, tables.rank)
    initial_factors = tables.play_factors("user")
    return fit_factors(
        matrix, initial_factors, ImplicitLoss(reg), tables.rank, iterations
    ).stacked()


def implicit_fit_random_start(
    spark: SparkSession,
    folder: str,
    rank: int = PLAY_RANK,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train from a standard normal initialisation and return the listener and song factors."""
    tables = Tables(spark, folder)
    matrix, _ = build_weight_matrix(tables, rank)
    initial_factors = normal_factors(tables.listeners, "user", rank, seed)
    return fit_factors(
        matrix, initial_factors, ImplicitLoss(reg), rank, iterations
    ).stacked()


def implicit_fit_to_convergence(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_iterations: int = 20,
    min_gain: float = 0.01,
    reg: float = PLAY_REG,
    model: str | None = None,
) -> DataFrame:
    """Train until an iteration's relative loss reduction is at most ``min_gain``; save the model.

    Starts from the stored listener factors, writes ``users`` and ``songs``, and returns the metrics
    for each iteration.
    """
    tables = Tables(spark, folder, model=model)
    matrix, _ = build_weight_matrix(tables, tables.rank)
    initial_factors = tables.play_factors("user")
    steps = iterate_factors(
        matrix, initial_factors, ImplicitLoss(reg), tables.rank, max_iterations
    )
    rows, prev_metrics = [], None
    for iteration, (trained_model, metrics) in enumerate(steps, 1):
        converged = (
            prev_metrics is not None
            and metrics.loss >= (1 - min_gain) * prev_metrics.loss
        )
        rows.append((iteration, metrics.loss, metrics.train_error, converged))
        if converged:
            break
        prev_metrics = metrics
    store = Store(spark, output).put(
        users=trained_model.users, songs=trained_model.songs
    )
    store.commit(iterations=iteration, converged=converged, loss=metrics.loss)
    schema = "iteration int, loss double, train_error double, converged boolean"
    return create_small_dataframe(spark, rows, schema)
