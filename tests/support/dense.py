"""Slow, dense NumPy reference implementations that follow the model definitions directly."""

import math
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import cached_property
from itertools import compress

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tastegrid.sources.tables import FEATURES, SCHEMAS

Cells = dict[tuple[int, int], float]


class Dataset:
    """A directory of input tables, read without Spark. Matrices use NaN for missing cells."""

    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def sql(self, query: str):
        """Run a DuckDB query over the input tables and return an Arrow table."""
        with duckdb.connect(config={"temp_directory": ""}) as connection:
            for table in SCHEMAS:
                connection.register(
                    table, pq.read_table(f"{self.folder}/{table}.parquet")
                )
            return connection.sql(query).to_arrow_table()

    @cached_property
    def users(self) -> list[int]:
        return sorted(row["user_id"] for row in self.rows("listeners"))

    @cached_property
    def songs(self) -> list[int]:
        return sorted(row["song_id"] for row in self.rows("songs"))

    @cached_property
    def heard(self) -> Cells:
        latest = _get_last_valid_records(
            sorted(self.rows("play_counts"), key=lambda row: row["line_id"])
        )
        return {pair: row["play_count"] for pair, row in latest.items()}

    @cached_property
    def feed(self) -> Cells:
        latest = get_latest_updates(self.rows("play_updates"))
        return {pair: row["play_count"] for pair, row in latest.items()}

    def matrix(self, cells: Cells) -> np.ndarray:
        return to_dense(cells, self.users, self.songs)

    @cached_property
    def counts(self) -> np.ndarray:
        return self.matrix(self.heard)

    @cached_property
    def weights(self) -> np.ndarray:
        return self.counts * alpha(self.counts)

    def vectors(
        self, side: str, ids: list[int], column: str = "play_factors"
    ) -> np.ndarray:
        rank = 40 if column == "play_factors" else 10
        vectors_by_id = {
            row[f"{side}_id"]: row[column] for row in self.rows(f"{side}_vectors")
        }
        return np.array([vectors_by_id.get(i) or [0.0] * rank for i in ids]).reshape(
            len(ids), rank
        )

    @cached_property
    def x(self) -> np.ndarray:
        return self.vectors("user", self.users)

    @cached_property
    def y(self) -> np.ndarray:
        return self.vectors("song", self.songs)

    @cached_property
    def ratings(self) -> tuple[list[int], list[int], np.ndarray]:
        """The user ids and song ids with valid ratings, and the rating matrix."""
        cells = {
            (row["user_id"], row["song_id"]): row["rating"]
            for row in sorted(self.rows("ratings"), key=lambda row: row["rating_id"])
            if None not in row.values() and math.isfinite(row["rating"])
        }
        users = sorted({user for user, _ in cells})
        songs = sorted({song for _, song in cells})
        return users, songs, to_dense(cells, users, songs)

    @cached_property
    def points(self) -> tuple[list[dict], np.ndarray, np.ndarray]:
        """The rows, features and labels of the valid labeled points."""

        def to_values(row: dict) -> list[float]:
            return [value or 0.0 for value in [*(row["features"] or []), row["label"]]]

        rows = [
            row
            for row in self.rows("labeled_points")
            if len(to_values(row)) == FEATURES + 1 and np.isfinite(to_values(row)).all()
        ]
        matrix = np.array([to_values(row) for row in rows]).reshape(
            len(rows), FEATURES + 1
        )
        return rows, matrix[:, :-1], matrix[:, -1]


def get_latest_updates(updates: list[dict]) -> dict[tuple[int, int], dict]:
    def sort_key(row: dict) -> tuple:
        return row["played_at"] or datetime.min, row["update_id"]

    return _get_last_valid_records(sorted(updates, key=sort_key))


def to_dense(cells: Cells, users: list[int], songs: list[int]) -> np.ndarray:
    row_index, column_index = (
        {key: i for i, key in enumerate(ids)} for ids in (users, songs)
    )
    matrix = np.full((len(users), len(songs)), np.nan)
    for (user, song), value in cells.items():
        if user in row_index and song in column_index:
            matrix[row_index[user], column_index[song]] = value
    return matrix


def has_cell(matrix: np.ndarray) -> np.ndarray:
    return ~np.isnan(matrix)


def alpha(counts: np.ndarray) -> float:
    return np.isnan(counts).sum() / np.nansum(counts) if has_cell(counts).any() else 0.0


def solve_implicit(
    weights: np.ndarray, fixed_factors: np.ndarray, reg: float = 0.8
) -> np.ndarray:
    """Solve the full implicit ALS normal equations one row at a time."""
    regularised_gram = fixed_factors.T @ fixed_factors + reg * np.eye(
        fixed_factors.shape[1]
    )
    factors = np.zeros((len(weights), fixed_factors.shape[1]))
    for i, row in enumerate(weights):
        w = row[has_cell(row)]
        f = fixed_factors[has_cell(row)]
        if len(w):
            factors[i] = np.linalg.solve(regularised_gram + (f.T * w) @ f, (1 + w) @ f)
    return factors


def implicit_steps(
    weights: np.ndarray, x: np.ndarray, iterations: int = 5, reg: float = 0.8
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    weights_by_song = np.ascontiguousarray(weights.T)
    for _ in range(iterations):
        y = solve_implicit(weights_by_song, x, reg)
        x = solve_implicit(weights, y, reg)
        yield x, y


def retrain(
    data: Dataset, x: np.ndarray, y: np.ndarray, later: Cells, iterations: int = 5
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Warm-start from ``x`` and ``y`` and return per-iteration metrics and the final factors."""
    train = data.weights
    holdout = np.where(has_cell(train), np.nan, data.matrix(later) * alpha(data.counts))
    sizes = (x.shape[1], has_cell(train).sum(), has_cell(holdout).sum())
    history = []
    for iteration, model in enumerate([(x, y), *implicit_steps(train, x, iterations)]):
        errors = weighted_error(train, *model), weighted_error(holdout, *model)
        history.append((iteration, *sizes, *errors, implicit_loss(train, *model)))
    return history if has_cell(train).any() else [], *model


def fold_in(data: Dataset) -> list[tuple[int, int, np.ndarray]]:
    """Return each feed user's id, cell count and vector, solved against the stored song factors."""
    if not has_cell(data.counts).any():
        return []
    weights = data.matrix(data.heard | data.feed) * alpha(data.counts)
    rows = zip(
        data.users, has_cell(weights).sum(axis=1), solve_implicit(weights, data.y)
    )
    return list(compress(rows, has_cell(data.matrix(data.feed)).any(axis=1)))


def weighted_error(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    rows, columns = np.nonzero(has_cell(weights))
    errors = (1 + weights[rows, columns]) * (
        1 - (x[rows] * y[columns]).sum(axis=1)
    ) ** 2
    return errors.mean() if len(errors) else 0.0


def implicit_loss(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray, reg: float = 0.8
) -> float:
    errors = (1 + np.nan_to_num(weights)) * (has_cell(weights) - x @ y.T) ** 2
    return errors.sum() + reg * ((x**2).sum() + (y**2).sum())


def svd(
    weights: np.ndarray, rank: int = 40
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return U, the singular values and V, zero-padded beyond the matrix's rank."""
    u, values, vt = np.linalg.svd(np.nan_to_num(weights), full_matrices=False)
    # LAPACK returns about 1e-16 instead of zero for isolated users, and training amplifies the error.
    u[np.abs(u) < 1e-14] = 0.0
    effective_rank = min(rank, np.count_nonzero(values > 1e-6 * values.max(initial=0)))
    pad = [(0, 0), (0, rank - effective_rank)]
    return (
        np.pad(u[:, :effective_rank], pad),
        np.pad(values[:effective_rank], pad[1]),
        np.pad(vt[:effective_rank].T, pad),
    )


def solve_ratings(
    ratings: np.ndarray, fixed_factors: np.ndarray, reg: float = 0.01
) -> np.ndarray:
    """Fit a ridge regression to each row's observed entries; zero-fill the matrix to fit all entries."""
    factors = np.zeros((len(ratings), fixed_factors.shape[1]))
    for i, row in enumerate(ratings):
        factors[i] = ridge(fixed_factors[has_cell(row)], row[has_cell(row)], reg)
    return factors


def explicit_steps(
    ratings: np.ndarray, x: np.ndarray, iterations: int = 5, reg: float = 0.01
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _ in range(iterations):
        y = solve_ratings(ratings.T, x, reg)
        x = solve_ratings(ratings, y, reg)
        yield x, y


def ridge(features: np.ndarray, labels: np.ndarray, reg: float) -> np.ndarray:
    penalty = reg * max(len(labels), 1) * np.eye(features.shape[1])
    return np.linalg.solve(features.T @ features + penalty, features.T @ labels)


def mse(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return float(((labels - features @ weights) ** 2).mean())


def least_squares(data: Dataset) -> list[tuple[int, float, int, float]]:
    """Return (feature, weight, point count, MSE) rows for the minimum-norm least-squares fit."""
    points, features, labels = data.points
    weights = np.linalg.pinv(features, rcond=1e-12) @ labels if points else []
    return [
        (i, w, len(points), mse(features, labels, weights))
        for i, w in enumerate(weights)
    ]


def gradient_descent(
    features: np.ndarray, labels: np.ndarray, step_size: float = 1.0
) -> Iterator[tuple[int, np.ndarray, float, bool]]:
    """Yield the iteration number, weights, update norm and convergence flag for each step."""
    weights = np.zeros(features.shape[1])
    for iteration in range(1, 101 if len(labels) else 0):
        update = (
            step_size
            * (features @ weights - labels)
            @ features
            / len(labels)
            / iteration**0.5
        )
        weights = weights - update
        update_norm = np.linalg.norm(update)
        converged = iteration >= 2 and update_norm < 0.001 * max(
            np.linalg.norm(weights), 1
        )
        yield iteration, weights, update_norm, converged
        if converged:
            return


def _get_last_valid_records(records: Iterable[dict]) -> dict[tuple[int, int], dict]:
    return {
        (row["user_id"], row["song_id"]): row
        for row in records
        if None not in (row["user_id"], row["song_id"], row["play_count"])
        and 0 < row["play_count"] < math.inf
    }
