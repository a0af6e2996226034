"""Linear models without an intercept, for dense points with ``label`` and ``features`` columns.

For any weights, the squared error depends on the points only through the R factor of the QR
decomposition of ``[features label]``. Each task factorises its own rows and a tree reduction merges
the results (TSQR), so one pass supports both an exact fit and every gradient descent step.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED, random_bits
from tastegrid.functions.numbers import is_finite
from tastegrid.functions.vectors import all_finite, dot
from tastegrid.kernels.batches import to_array, to_matrix
from tastegrid.kernels.draws import uniform_draws
from tastegrid.operators.catalogue import Catalogue
from tastegrid.operators.matching import score_all_pairs
from tastegrid.operators.reduction import MAX_COLLECTED_ARRAYS, reduce_batches
from tastegrid.runtime.limits import Limits

# Relative singular value cutoff below which equally scaled features are treated as collinear.
_RANK_TOLERANCE = 1e-13
# Null space vector components below this magnitude are treated as rounding noise.
_NEGLIGIBLE_COMPONENT = 1e-10


def filter_valid_points(points: DataFrame, width: int) -> DataFrame:
    """Keep the points with exactly ``width`` features and no NaN or infinite values.

    Null labels are replaced with 0. Null features are preserved; every operator treats them as 0.
    """
    is_valid = (
        (F.size("features") == width)
        & all_finite("features")
        & is_finite(F.col("label"))
    )
    return points.withColumn("label", F.coalesce("label", F.lit(0.0))).where(is_valid)


def predict_linear(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Score every point with each ``model_id, weights`` row in ``models``.

    Returns ``model_id, point_id, label, prediction, residual``.
    """
    catalogue = Catalogue(
        models.select("model_id", "weights").toDF("id", "factors"), width
    )
    queries = points.select("point_id", "features", "label").toDF(
        "id", "factors", "label"
    )
    return score_all_pairs(queries, catalogue, carry=["label"]).selectExpr(
        "other_id AS model_id",
        "id AS point_id",
        "label",
        "score AS prediction",
        "label - score AS residual",
    )


def with_predictions(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``prediction`` column using a model with one ``feature, weight`` row per feature.

    Features must not contain nulls. The weights are inlined as literals to avoid a join.
    """
    weights = to_array(
        model.select("feature", "weight").toArrow().sort_by("feature")["weight"]
    )
    prediction = dot("features", "_weights", len(weights)).alias("prediction")
    return points.withColumn("_weights", F.lit(weights)).select(
        *points.columns, prediction
    )


def mean_squared_error(predictions: DataFrame) -> DataFrame:
    """Compute each model's number of ``points``, ``mse`` and ``bias`` (the mean residual)."""
    residual = F.col("residual")
    return predictions.groupBy("model_id").agg(
        F.count("*").alias("points"),
        F.avg(residual * residual).alias("mse"),
        F.avg(residual).alias("bias"),
    )


class Subsets(NamedTuple):
    """``count`` subsets of points; ``select(keys, index)`` returns a subset's boolean mask."""

    count: int
    key: Column
    select: Callable[[np.ndarray, int], np.ndarray]

    @classmethod
    def everything(cls) -> Self:
        return cls(1, F.lit(True), lambda keys, index: keys)

    @classmethod
    def folds(cls, num_folds: int) -> Self:
        """Define disjoint folds by ``point_id`` modulo ``num_folds``."""
        return cls(
            num_folds,
            F.pmod("point_id", F.lit(num_folds)),
            lambda keys, index: keys == index,
        )

    @classmethod
    def draws(cls, num_samples: int, fraction: float, seed: int = DEFAULT_SEED) -> Self:
        """Define independent Bernoulli samples with inclusion probability ``fraction``."""

        def select(bits: np.ndarray, index: int) -> np.ndarray:
            return uniform_draws(bits, np.array([index])) < fraction

        return cls(num_samples, random_bits(seed, F.col("point_id")), select)


class SquaredError(Protocol):
    """Mean squared error loss on a set of points, as a function of the weights."""

    @property
    def points(self) -> int: ...

    def mse(self, weights: np.ndarray) -> float: ...

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean of ``(w.x - label) x``, or zeros if there are no points."""


@dataclass(frozen=True)
class PointSummary:
    """Sufficient statistics: the point count and a square ``factor`` R with R'R = [X y]'[X y]."""

    points: int
    factor: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Self:
        return cls(0, np.zeros((width + 1, width + 1)))

    def __add__(self, other: Self) -> Self:
        merged = _compute_r_factor(np.vstack([self.factor, other.factor]))
        return PointSummary(self.points + other.points, merged)

    def mse(self, weights: np.ndarray) -> float:
        residual = self.factor @ np.append(weights, -1.0)
        return float(residual @ residual / max(self.points, 1))

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        residual = self.factor @ np.append(weights, -1.0)
        return residual @ self.factor[:, :-1] / max(self.points, 1)

    def solve(self, reg: float = 0.0) -> np.ndarray:
        """Return the minimum-norm weights that minimise the MSE plus ``reg |w|^2``."""
        features = self.factor[:, :-1]
        labels = self.factor[:, -1]
        is_nonzero = features.any(axis=0)
        ridge = np.sqrt(reg * self.points) * np.eye(is_nonzero.sum())
        weights = np.zeros(len(is_nonzero))
        if is_nonzero.any():
            system = np.vstack([features[:, is_nonzero], ridge])
            rhs = np.pad(labels, (0, len(ridge)))
            weights[is_nonzero] = _solve_min_norm(
                system, rhs, 0.0 if reg else _RANK_TOLERANCE
            )
        return weights


@dataclass(frozen=True)
class ScannedPoints:
    """A subset of points with too many features to summarise. Each evaluation scans the data."""

    rows: DataFrame
    width: int
    subsets: Subsets
    index: int

    @cached_property
    def points(self) -> int:
        return int(self._sums(np.zeros(self.width))[0])

    def mse(self, weights: np.ndarray) -> float:
        sums = self._sums(weights)
        return float(sums[1] / max(sums[0], 1))

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        sums = self._sums(weights)
        return sums[2:] / max(sums[0], 1)

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        width = self.width
        select = self.subsets.select
        index = self.index

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            rows = _to_augmented_matrix(batch, width)[
                select(to_array(batch["key"]), index)
            ]
            residual = rows @ np.append(weights, -1.0)
            return np.concatenate(
                [[len(rows), residual @ residual], residual @ rows[:, :-1]]
            )

        return reduce_batches(
            _with_subset_key(self.rows, self.subsets),
            np.zeros(width + 2),
            aggregate_batch,
        )


def summarise(points: DataFrame, width: int) -> PointSummary:
    """Summarise all points in a single pass."""
    return summarise_subsets(points, width, Subsets.everything())[0]


def summarise_subsets(
    points: DataFrame, width: int, subsets: Subsets
) -> list[PointSummary]:
    """Compute one summary per subset in a single pass."""
    num_subsets = subsets.count
    select = subsets.select
    # Each summary is packed as its R factor followed by one row holding the point count.
    shape = (num_subsets, width + 2, width + 1)

    def factorise(batch: pa.RecordBatch) -> np.ndarray:
        rows = _to_augmented_matrix(batch, width)
        keys = to_array(batch["key"])
        packed = np.empty(shape)
        for index in range(num_subsets):
            subset_rows = rows[select(keys, index)]
            packed[index, :-1], packed[index, -1] = _compute_r_factor(subset_rows), len(
                subset_rows
            )
        return packed

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        r_factors = np.linalg.qr(
            np.concatenate([left[:, :-1], right[:, :-1]], axis=1), mode="r"
        )
        return np.concatenate([r_factors, left[:, -1:] + right[:, -1:]], axis=1)

    merged = reduce_batches(
        _with_subset_key(points, subsets), np.zeros(shape), factorise, merge
    )
    return [PointSummary(int(packed[-1, 0]), packed[:-1]) for packed in merged]


def build_squared_error(points: DataFrame, width: int) -> SquaredError:
    """Build the squared error loss over all points for use in gradient descent."""
    return build_subset_squared_errors(points, width, Subsets.everything())[0]


def build_subset_squared_errors(
    points: DataFrame, width: int, subsets: Subsets
) -> list[SquaredError]:
    """Build each subset's loss from a summary, falling back to scans if summaries are too large."""
    summary_rows = MAX_COLLECTED_ARRAYS * subsets.count * (width + 2)
    if summary_rows <= Limits.of(points.sparkSession).broadcast_rows(width):
        return summarise_subsets(points, width, subsets)
    return [
        ScannedPoints(points, width, subsets, index) for index in range(subsets.count)
    ]


def _solve_min_norm(
    system: np.ndarray, rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Compute the minimum-norm least squares solution using SVD.

    Columns are scaled before determining the rank, so a large feature cannot mask a small one.
    """
    scales = np.abs(system).max(axis=0)
    u, singular_values, vt = np.linalg.svd(system / scales, full_matrices=False)
    above_cutoff = singular_values > tolerance * singular_values[0]
    solution = (
        (rhs @ u[:, above_cutoff] / singular_values[above_cutoff])
        @ vt[above_cutoff]
        / scales
    )
    # Project out the null space component, which does not affect predictions.
    null_basis = (
        np.where(np.abs(vt) > _NEGLIGIBLE_COMPONENT, vt, 0.0)[~above_cutoff] / scales
    )
    return solution - np.linalg.lstsq(null_basis.T, solution)[0] @ null_basis


def _with_subset_key(points: DataFrame, subsets: Subsets) -> DataFrame:
    return points.select("label", "features", subsets.key.alias("key"))


def _to_augmented_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.column_stack(
        [to_matrix(batch["features"], width), to_array(batch["label"])]
    )


def _compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    num_padding_rows = max(matrix.shape[1] - len(matrix), 0)
    return np.linalg.qr(np.pad(matrix, [(0, num_padding_rows), (0, 0)]), mode="r")
