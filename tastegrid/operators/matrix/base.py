"""The layout-independent sparse matrix interface used by the factorisation algorithms."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.kernels.ridge import ImplicitLoss, Loss
from tastegrid.kernels.sparse import SparseRows
from tastegrid.operators.factors import normal_factors, filter_by_ids, union_sides
from tastegrid.operators.matrix.panels import Panel

SaveUsers = Callable[[DataFrame], None]

NUM_FIT_SUMS = 5


def compute_fit_sums(
    train: SparseRows, held_out: SparseRows, users: np.ndarray, songs: np.ndarray
) -> np.ndarray:
    """Compute the partial sums for ``Fit.from_sums`` over a block of users."""
    scores = train.scores(users, songs)
    val_scores = held_out.scores(users, songs)
    losses = (1 + train.values) @ (1 - scores) ** 2, (1 + held_out.values) @ (
        1 - val_scores
    ) ** 2
    return np.array([len(scores), len(val_scores), *losses, scores @ scores])


@dataclass(frozen=True)
class Fit:
    """Fit metrics for user and song factors on a matrix of confidence weights."""

    train_cells: int
    validation_cells: int
    cell_loss: float
    validation_loss: float
    empty_loss: float
    penalty: float

    @classmethod
    def from_sums(
        cls,
        sums: Sequence[float],
        user_gram: np.ndarray,
        song_gram: np.ndarray,
        reg: float,
    ) -> Self:
        """Build from ``sums``: the first four fields, then the sum of squared training scores.

        The sum of squared scores over all pairs is derived from the two Gram matrices, so
        unobserved pairs are never enumerated.
        """
        train_cells, validation_cells, cell_loss, validation_loss, squared_score_sum = (
            sums
        )
        return cls(
            train_cells=int(train_cells),
            validation_cells=int(validation_cells),
            cell_loss=float(cell_loss),
            validation_loss=float(validation_loss),
            empty_loss=max(
                float((user_gram * song_gram).sum() - squared_score_sum), 0.0
            ),
            penalty=reg * float(user_gram.trace() + song_gram.trace()),
        )

    @property
    def train_error(self) -> float:
        """The mean weighted error per training cell. Unlike the loss, it can rise in training."""
        return self.cell_loss / max(self.train_cells, 1)

    @property
    def validation_error(self) -> float:
        """The mean weighted error per held-out cell."""
        return self.validation_loss / max(self.validation_cells, 1)

    @property
    def loss(self) -> float:
        """The training objective: observed and unobserved loss plus the regularisation penalty."""
        return self.cell_loss + self.empty_loss + self.penalty


@dataclass(frozen=True)
class FactorModel:
    """Song factors, with user factors derived lazily from them in one pass over the matrix."""

    song_panel: Panel
    derive_users: Callable[[], DataFrame]

    @cached_property
    def users(self) -> DataFrame:
        return self.derive_users().select("id", "factors")

    @cached_property
    def songs(self) -> DataFrame:
        return self.song_panel.to_frame()

    def stacked(self) -> DataFrame:
        """Return the union of the user and song factors as ``side, id, factors``."""
        return union_sides(self.users, self.songs)


@dataclass(frozen=True, kw_only=True)
class SparseMatrix(ABC):
    """A sparse matrix of all ``users`` by all ``songs``; entries without a stored cell are zero.

    User vectors are passed and returned as factor tables, where a missing row means zeros, and song
    vectors as panels. Cells in the ``held_out`` fold only count towards the validation error.
    """

    users: DataFrame
    songs: DataFrame
    scale: float = 1.0
    held_out: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession

    def scaled(self, factor: float) -> Self:
        """Return a view with every value multiplied by ``factor``."""
        return replace(self, scale=self.scale * factor)

    def holding_out(self, fold: int) -> Self:
        """Return a view that holds out ``fold`` and trains on the other folds."""
        return replace(self, held_out=fold)

    def prepared_for(self, users: DataFrame) -> Self:
        """Return a view optimised for repeated passes with the same ``users`` DataFrame object."""
        return self

    @property
    def all_cells(self) -> DataFrame:
        """The training and held-out cells: ``user_id, song_id, value, is_held_out``."""
        return self._valued(self._stored_cells())

    @property
    def cells(self) -> DataFrame:
        """The training cells: ``user_id, song_id, value``."""
        return self.all_cells.where(~F.col("is_held_out")).drop("is_held_out")

    def column_panel(self, *aggregates: Column) -> Panel:
        """Return a panel with one column per aggregate of a song's values; 0 if it has no cells."""
        song_stats = self.cells.groupBy("song_id").agg(F.array(*aggregates))
        return self.panel(song_stats.toDF("id", "factors"), len(aggregates))

    def played_songs(self) -> DataFrame:
        """Return the ids of songs with at least one cell."""
        return self._stored_cells().select("song_id").distinct()

    def random_panel(self, width: int, seed: int) -> Panel:
        """Return a panel of standard normal samples that depend only on the seed and song ids."""
        return self.panel(normal_factors(self.songs, "song", width, seed), width)

    def as_queries(self, users: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the ``users`` that have cells, and their played songs as search exclusions."""
        pairs = self.all_cells.select("user_id", "song_id")
        return filter_by_ids(users, pairs.select("user_id").distinct()), pairs

    def _valued(self, stored_cells: DataFrame) -> DataFrame:
        """Scale the stored values and replace ``fold`` with an ``is_held_out`` flag."""
        is_held_out = F.col("fold").eqNullSafe(F.lit(self.held_out))
        updated_columns = {
            "value": F.col("value") * self.scale,
            "is_held_out": is_held_out,
        }
        return stored_cells.withColumns(updated_columns).drop("fold")

    @abstractmethod
    def panel(self, factors: DataFrame, width: int) -> Panel:
        """Convert a factor table to a panel; unknown ids are ignored and missing songs get zeros."""

    @abstractmethod
    def times(self, songs: Panel) -> DataFrame:
        """Multiply the matrix by a panel, returning one vector per user."""

    @abstractmethod
    def transposed_times(self, users: DataFrame, width: int) -> Panel:
        """Multiply the transposed matrix by a table of user factors."""

    @abstractmethod
    def there_and_back(self, songs: Panel) -> Panel:
        """Compute ``transposed_times(times(songs))``."""

    @abstractmethod
    def solve_users(self, songs: Panel, loss: Loss) -> DataFrame:
        """Solve for all user factors with song factors fixed; return ``id, cells, factors``."""

    @abstractmethod
    def solve_songs(self, users: DataFrame, loss: Loss, rank: int) -> Panel:
        """Solve for all song factors with user factors fixed."""

    @abstractmethod
    def measure(
        self, songs: Panel, loss: ImplicitLoss, users: DataFrame | None = None
    ) -> Fit:
        """Evaluate the fit of ``songs`` and ``users``, solving for ``users`` if omitted."""

    @abstractmethod
    def advance(self, songs: Panel, loss: Loss) -> Panel:
        """Return the song factors after one ALS iteration: ``solve_songs(solve_users(songs))``."""

    @abstractmethod
    def measure_and_advance(
        self,
        songs: Panel,
        loss: ImplicitLoss,
        save: SaveUsers | None = None,
        is_last: bool = False,
    ) -> tuple[Fit, Panel]:
        """Solve for the user factors once and use them to ``measure``, ``save`` and ``advance``.

        If ``is_last`` is set, the song factors are returned unchanged.
        """

    @abstractmethod
    def _stored_cells(self) -> DataFrame:
        """Return the unscaled cells as ``user_id, song_id, value, fold``."""
