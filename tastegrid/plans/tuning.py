"""Tuning and model comparison jobs for the implicit-feedback model.

Within a job, all fits share one partitioned matrix and run concurrently.
"""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import iterate_factors
from tastegrid.operators.factors import normal_factors
from tastegrid.operators.matrix import Fit, SparseMatrix, arrange
from tastegrid.operators.plays import scale_counts
from tastegrid.operators.splits import TRAIN_FOLD, VALIDATION_FOLD, assign_equal_folds
from tastegrid.operators.svd import decompose, get_working_width
from tastegrid.plans.inputs import (
    ITERATIONS,
    PLAY_REG,
    load_new_cells,
    build_weight_matrix,
    load_weighted_history,
)
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store
from tastegrid.sources.tables import PLAY_RANK, Tables


def implicit_start_comparison(
    spark: SparkSession,
    folder: str,
    rank: int = PLAY_RANK,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare loss and error per iteration between SVD and random initialization."""
    tables = Tables(spark, folder)
    matrix, stats = build_weight_matrix(tables, get_working_width(rank))
    train_from = partial(
        _collect_fits, matrix, rank=rank, reg=reg, iterations=iterations
    )
    actions = [
        lambda: train_from(decompose(matrix, rank).as_model().users),
        lambda: train_from(normal_factors(tables.listeners, "user", rank, seed)),
    ]
    runs = run_concurrently(spark, actions) if stats.cells else []
    return create_small_dataframe(
        spark,
        (
            (
                iteration,
                svd_fit.loss,
                svd_fit.train_error,
                random_fit.loss,
                random_fit.train_error,
            )
            for iteration, (svd_fit, random_fit) in enumerate(zip(*runs), 1)
        ),
        "iteration int, svd_loss double, svd_error double, random_loss double, random_error double",
    )


def implicit_grid_search(
    spark: SparkSession,
    folder: str,
    ranks: tuple[int, ...] = (10, 40),
    regs: tuple[float, ...] = (0.8, 8.0, 80.0),
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Grid-search rank and regularization, and flag the pair with the lowest validation error.

    Trains on the play history and validates on new cells from the update feed. Listener factors are
    initialized from the stored vectors, truncated to each rank.
    """
    tables = Tables(spark, folder)
    history, stats = load_weighted_history(tables)
    holdout = scale_counts(load_new_cells(tables, history), stats.scale)
    cells = history.withColumn("fold", F.lit(TRAIN_FOLD)).union(
        holdout.withColumn("fold", F.lit(VALIDATION_FOLD))
    )
    grid = sorted(product(ranks, regs))
    matrix = arrange(
        cells, "weight", tables.listeners, tables.songs, max(ranks), fits=len(grid)
    )

    def evaluate(rank: int, reg: float) -> Fit:
        users = tables.play_factors("user").withColumn(
            "factors", F.slice("factors", 1, rank)
        )
        return _collect_fits(
            matrix.holding_out(VALIDATION_FOLD), users, rank, reg, iterations
        )[-1]

    fits = dict(
        zip(
            grid,
            run_concurrently(spark, [partial(evaluate, *params) for params in grid]),
        )
    )
    best_params = min(grid, key=lambda params: fits[params].validation_error)
    return create_small_dataframe(
        spark,
        (
            (*params, fit.train_error, fit.validation_error, params == best_params)
            for params, fit in fits.items()
        ),
        "factor_rank int, reg double, train_error double, validation_error double, is_best boolean",
    )


def implicit_cross_validation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    folds: int = 5,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation on equal-sized random folds, and return the errors per fold.

    Initializes from the stored listener vectors, and writes every cell with its fold to ``folds``.
    """
    tables = Tables(spark, folder)
    cells, stats = load_weighted_history(tables)
    store = Store(spark, output).put(
        folds=assign_equal_folds(cells, stats.cells, folds, seed)
    )
    split_cells = store.commit(alpha=stats.alpha, seed=seed).read("folds")
    matrix = arrange(
        split_cells, "weight", tables.listeners, tables.songs, PLAY_RANK, fits=folds
    )
    initial_factors = tables.play_factors("user")
    matrix = matrix.prepared_for(initial_factors)

    def evaluate_fold(fold: int) -> tuple[int, int, int, float, float]:
        fit = _collect_fits(
            matrix.holding_out(fold), initial_factors, PLAY_RANK, reg, iterations
        )[-1]
        return (
            fold,
            fit.train_cells,
            fit.validation_cells,
            fit.train_error,
            fit.validation_error,
        )

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, [partial(evaluate_fold, fold) for fold in range(1, folds + 1)]
        ),
        "fold int, train_cells bigint, validation_cells bigint, train_error double,"
        " validation_error double",
    )


def _collect_fits(
    matrix: SparseMatrix, start: DataFrame, rank: int, reg: float, iterations: int
) -> list[Fit]:
    return [
        fit
        for _, fit in iterate_factors(
            matrix, start, ImplicitLoss(reg), rank, iterations
        )
    ]
