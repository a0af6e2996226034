"""Panels: tall-and-skinny matrices with one row per song."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastegrid.kernels.batches import Batches, to_batch, to_matrix
from tastegrid.operators.factors import gram_matrix
from tastegrid.operators.reduction import FACTOR_SCHEMA, reduce_batches
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize


class Panel(ABC):
    """The song side of a factorisation. Panels from the same matrix can be combined."""

    @abstractmethod
    def to_frame(self) -> DataFrame:
        """Return the panel as a factor table."""

    @abstractmethod
    def map_rows(self, func: Callable[..., np.ndarray], *others: Self) -> Self:
        """Apply ``func`` to the rows of this panel and ``others``, aligned by song id."""

    @abstractmethod
    def inner(self, other: Self) -> np.ndarray:
        """Return the pairwise dot products between the columns of this panel and ``other``."""

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of the columns."""
        return self.inner(self)

    def settled(self) -> Self:
        """Materialize the panel so that it can be reused without recomputation."""
        return self

    def __matmul__(self, coefficients: np.ndarray) -> Self:
        return self.map_rows(lambda rows: rows @ coefficients)

    def __sub__(self, other: Self) -> Self:
        return self.map_rows(np.subtract, other)

    def scale_rows(self, scales: Self) -> Self:
        """Multiply each row by that song's entry in the single-column panel ``scales``."""
        return self.map_rows(np.multiply, scales)

    def beside(self, other: Self) -> Self:
        """Concatenate this panel and ``other`` horizontally."""
        return self.map_rows(lambda *matrices: np.hstack(matrices), other)


@dataclass(frozen=True)
class SmallPanel(Panel):
    """A panel that fits within the broadcast limit, stored as a NumPy array sorted by id."""

    spark: SparkSession
    ids: np.ndarray
    values: np.ndarray

    def to_frame(self) -> DataFrame:
        table = pa.Table.from_batches([to_batch(id=self.ids, factors=self.values)])
        num_partitions = pieces(len(self.ids), Limits.of(self.spark).tile_rows)
        return self.spark.createDataFrame(table, FACTOR_SCHEMA).coalesce(num_partitions)

    def map_rows(self, func: Callable[..., np.ndarray], *others: Self) -> Self:
        return replace(
            self, values=func(self.values, *(other.values for other in others))
        )

    def inner(self, other: Self) -> np.ndarray:
        return self.values.T @ other.values


@dataclass(frozen=True)
class TablePanel(Panel):
    """A distributed panel with any number of rows, stored as a factor table."""

    rows: DataFrame
    width: int

    def to_frame(self) -> DataFrame:
        return self.rows

    def map_rows(self, func: Callable[..., np.ndarray], *others: Self) -> Self:
        widths = [panel.width for panel in (self, *others)]

        def map_batches(batches: Batches) -> Batches:
            for batch in batches:
                yield to_batch(
                    id=batch["id"], factors=func(*_to_matrices(batch, widths))
                )

        width = func(*(np.empty((0, width)) for width in widths)).shape[1]
        return TablePanel(
            self._joined(*others).mapInArrow(map_batches, FACTOR_SCHEMA), width
        )

    def inner(self, other: Self) -> np.ndarray:
        widths = [self.width, other.width]

        def compute_dot_products(batch: pa.RecordBatch) -> np.ndarray:
            left, right = _to_matrices(batch, widths)
            return left.T @ right

        return reduce_batches(
            self._joined(other), np.zeros(widths), compute_dot_products
        )

    def gram(self) -> np.ndarray:
        return gram_matrix(self.rows, self.width)

    def settled(self) -> Self:
        return replace(self, rows=materialize(self.rows))

    def _joined(self, *others: Self) -> DataFrame:
        joined = self.rows
        for index, other in enumerate(others):
            joined = joined.join(other.rows.toDF("id", f"factors_{index}"), "id")
        return joined


def _to_matrices(batch: pa.RecordBatch, widths: list[int]) -> list[np.ndarray]:
    return [
        to_matrix(column, width) for column, width in zip(batch.columns[1:], widths)
    ]
