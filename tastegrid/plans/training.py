"""Resumable training of the implicit-feedback model.

Each iteration is checkpointed as one store commit containing the user and song factors, the
settings and the training history. Rerunning a job with the same output resumes from the last
commit; uncommitted writes from an interrupted run are ignored.
"""

import time
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.functions.vectors import zeros
from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.alternating import iterate_factors
from tastegrid.operators.factors import fill_missing
from tastegrid.operators.lines import get_accepted_rows, get_quarantined_lines
from tastegrid.operators.matrix import Fit, Panel, SparseMatrix, arrange, narrowed
from tastegrid.operators.plays import (
    get_latest_counts,
    compute_matrix_stats,
    scale_counts,
)
from tastegrid.operators.splits import TRAIN_FOLD, VALIDATION_FOLD, assign_holdout_folds
from tastegrid.operators.svd import decompose, get_working_width
from tastegrid.plans.inputs import (
    ITERATIONS,
    PLAY_REG,
    TRAIN_FRACTION,
    load_new_cells,
    load_parsed_plays,
    build_weight_matrix,
    load_weighted_history,
)
from tastegrid.plans.play_matrix import put_split
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.log import log
from tastegrid.runtime.scratch import materialize, new_scratch_path
from tastegrid.sources.store import Store
from tastegrid.sources.tables import PLAY_RANK, Tables

_HISTORY_SCHEMA = (
    "iteration int, run int, alpha double, train_cells bigint, validation_cells bigint,"
    " train_error double, validation_error double, loss double, seconds double"
)


def implicit_train_from_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    text: str | None = None,
    shape: tuple[int, ...] = (),
    rank: int = PLAY_RANK,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a model from raw play-count lines, and return its errors per iteration.

    Reads the files at ``text`` if given, otherwise the ``play_lines`` table. Ids come from the
    listener and song tables, or range from 1 to the two dimensions in ``shape``. The job holds out
    a random fraction of the cells, initializes from the SVD of the rest (iteration 0) and then
    trains. It writes ``quarantine``, ``train``, ``validation``, ``users``, ``songs`` and
    ``history``, which also records each iteration's duration in seconds.
    """
    tables = Tables(spark, folder, shape)
    store = Store(spark, output)
    store.require_settings(
        text=text,
        shape=list(shape),
        rank=rank,
        reg=reg,
        train_fraction=train_fraction,
        seed=seed,
    )
    if "train" not in store:
        _prepare_cells(tables, store, text, train_fraction, seed)

    run, loss = _TrainingRun(store), ImplicitLoss(reg)
    if not store.facts["matrix"]["cells"]:
        run.write_zeros(tables, rank)
    elif run.last_iteration < iterations:
        matrix = _load_split_matrix(
            tables, store, rank if run.history else get_working_width(rank)
        )
        if not run.history:
            initial_model = decompose(matrix, rank).as_model()
            run.begin(matrix, initial_model.song_panel, initial_model.users, loss)
        run.train(narrowed(matrix, rank), store.read("users"), loss, rank, iterations)
    return run.finish().drop("run", "seconds")


def implicit_retrain(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str | None = None,
    validation: str | None = None,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
) -> DataFrame:
    """Warm-start a model of any rank on all play counts, and return its errors per iteration.

    Iteration 0 evaluates the initial factors, taken from ``model`` or else the stored vectors, with
    zeros for missing ids. ``validation`` is a path to Parquet data with the ``play_updates``
    schema; its pairs that are not in the play history are evaluated but never trained on. The job
    writes ``train``, ``validation``, ``users``, ``songs`` and ``history``, so its output can be the
    next warm start. With no training cells, the history is empty and all vectors are zero.
    """
    tables = Tables(spark, folder, model=model)
    store = Store(spark, output)
    rank = tables.rank
    store.require_settings(model=model, validation=validation, rank=rank, reg=reg)
    if "train" not in store:
        train, stats = load_weighted_history(tables)
        holdout = (
            load_new_cells(tables, train, validation) if validation else train.limit(0)
        )
        store.put(train=train, validation=scale_counts(holdout, stats.scale))
        store.commit(alpha=stats.alpha, matrix=asdict(stats))

    run, loss = _TrainingRun(store), ImplicitLoss(reg)
    if not store.facts["matrix"]["cells"]:
        run.write_zeros(tables, rank)
    elif run.last_iteration < iterations:
        matrix = _load_split_matrix(tables, store, rank)
        if not run.history:
            users = fill_missing(tables.play_factors("user"), tables.listeners, rank)
            run.begin(
                matrix, matrix.panel(tables.play_factors("song"), rank), users, loss
            )
        run.train(matrix, store.read("users"), loss, rank, iterations)
    metric_cols = (
        "train_cells",
        "validation_cells",
        "train_error",
        "validation_error",
        "loss",
    )
    return run.finish().select(
        "iteration", F.lit(rank).alias("factor_rank"), *metric_cols
    )


def implicit_fit_checkpointed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
    reg: float = PLAY_REG,
    model: str | None = None,
    train_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the play counts up to iteration ``iterations``, resuming any run in ``output``.

    The first run initializes from the stored listener vectors and uses their rank. Returns the
    training history, including the ``run`` that computed each iteration. If ``train_fraction`` is
    below 1, the remaining cells are held out and the history includes their ``validation_error``.
    """
    tables = Tables(spark, folder, model=model)
    store = Store(spark, output)
    store.require_settings(
        rank=tables.rank, reg=reg, train_fraction=train_fraction, seed=seed
    )
    run = _TrainingRun(store)
    has_holdout = train_fraction < 1
    if run.last_iteration < iterations:
        if has_holdout:
            cells, stats = load_weighted_history(tables)
            split_cells = assign_holdout_folds(cells, stats.cells, train_fraction, seed)
            matrix = arrange(
                split_cells, "weight", tables.listeners, tables.songs, tables.rank
            )
            matrix = matrix.holding_out(VALIDATION_FOLD)
        else:
            matrix, stats = build_weight_matrix(tables, tables.rank)
        store.facts.update(alpha=stats.alpha, matrix=asdict(stats))
        initial_factors = (
            store.read("users") if run.history else tables.play_factors("user")
        )
        run.train(matrix, initial_factors, ImplicitLoss(reg), tables.rank, iterations)
    history = run.finish().select(
        "iteration", "run", "train_error", "loss", "validation_error"
    )
    return history if has_holdout else history.drop("validation_error")


def implicit_fit_resume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    stop_after: int = 2,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Train in two runs that share only a checkpoint; the metrics match an uninterrupted run."""
    output = output or new_scratch_path(spark)
    implicit_fit_checkpointed(spark, folder, output, stop_after)
    return implicit_fit_checkpointed(spark, folder, output, iterations)


def _prepare_cells(
    tables: Tables,
    store: Store,
    text_path: str | None,
    train_fraction: float,
    seed: int,
) -> None:
    parsed = load_parsed_plays(tables, text_path)
    cells = materialize(get_latest_counts(get_accepted_rows(parsed)))
    stats = compute_matrix_stats(cells, tables.listeners, tables.songs)
    log.info("read %s, alpha=%s", stats, stats.alpha)
    put_split(
        store,
        assign_holdout_folds(
            scale_counts(cells, stats.scale), stats.cells, train_fraction, seed
        ),
    )
    store.put(quarantine=get_quarantined_lines(parsed)).commit(
        alpha=stats.alpha, matrix=asdict(stats)
    )


def _load_split_matrix(tables: Tables, store: Store, width: int) -> SparseMatrix:
    train = store.read("train").withColumn("fold", F.lit(TRAIN_FOLD))
    cells = train.unionByName(
        store.read("validation").withColumn("fold", F.lit(VALIDATION_FOLD))
    )
    matrix = arrange(cells, "weight", tables.listeners, tables.songs, width)
    return matrix.holding_out(VALIDATION_FOLD)


class _TrainingRun:
    """A single run of a resumable training job, checkpointed to ``store``."""

    def __init__(self, store: Store):
        self.store = store
        self.history: list[dict[str, Any]] = store.facts.get("history", [])
        self.number = self.history[-1]["run"] + 1 if self.history else 1
        self._clock = time.monotonic()

    @property
    def last_iteration(self) -> int:
        return self.history[-1]["iteration"] if self.history else -1

    def begin(
        self, matrix: SparseMatrix, songs: Panel, users: DataFrame, loss: ImplicitLoss
    ) -> None:
        """Save and evaluate the initial factors as iteration 0."""
        self.write(songs, users)
        self.commit(0, matrix.measure(songs, loss, self.store.read("users")))

    def train(
        self,
        matrix: SparseMatrix,
        users: DataFrame,
        loss: ImplicitLoss,
        rank: int,
        max_iter: int,
    ) -> None:
        completed = max(self.last_iteration, 0)
        if completed == max_iter:
            return
        steps = iterate_factors(
            matrix, users, loss, rank, max_iter - completed, save=self.write
        )
        for iteration, (_, fit) in enumerate(steps, completed + 1):
            self.commit(iteration, fit)

    def write(self, songs: Panel, users: DataFrame) -> None:
        self.store.put(users=users, songs=songs.to_frame())

    def write_zeros(self, tables: Tables, rank: int) -> None:
        """Save all-zero factors, the optimum for an empty matrix, unless already saved."""
        if "users" not in self.store:
            id_dfs = tables.listeners, tables.songs
            users, songs = (
                ids.toDF("id").withColumn("factors", zeros(rank)) for ids in id_dfs
            )
            self.store.put(users=users, songs=songs)

    def commit(self, iteration: int, fit: Fit) -> None:
        start_time, self._clock = self._clock, time.monotonic()
        entry = {
            "iteration": iteration,
            "run": self.number,
            "alpha": self.store.facts["alpha"],
            "train_cells": fit.train_cells,
            "validation_cells": fit.validation_cells,
            "train_error": fit.train_error,
            "validation_error": fit.validation_error,
            "loss": fit.loss,
            "seconds": self._clock - start_time,
        }
        self.history = [*self.history, entry]
        self.store.commit(history=self.history, finished=False)
        log.info("saved %s", entry)

    def finish(self) -> DataFrame:
        """Return the training history, committing it as a table if not already committed."""
        rows = (entry.values() for entry in self.history)
        history = create_small_dataframe(self.store.spark, rows, _HISTORY_SCHEMA)
        if not self.store.facts.get("finished"):
            self.store.put(history=history).commit(finished=True)
        return history
