"""Batches of sparse matrix rows in compressed sparse row (CSR) format."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import flatten_lists, list_lengths, lengths_to_offsets

# Blocks of about this many doubles fit in a CPU core's cache.
_STACK_ENTRIES = 1 << 16


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, num_rows: int) -> Self:
        return cls(
            np.zeros(num_rows + 1, dtype=np.intp),
            np.zeros(0, dtype=np.intp),
            np.zeros(0),
        )

    @classmethod
    def from_lists(cls, columns: pa.Array, values: pa.Array | None = None) -> Self:
        """Build rows from Arrow lists of column indices and values. Values default to 1."""
        flat_columns = flatten_lists(columns)
        flat_values = (
            np.ones(len(flat_columns)) if values is None else flatten_lists(values)
        )
        return cls(lengths_to_offsets(list_lengths(columns)), flat_columns, flat_values)

    @classmethod
    def summing(cls, offsets: np.ndarray) -> Self:
        """Build a segment-sum matrix, whose product sums the rows between adjacent ``offsets``."""
        return cls(offsets, np.arange(offsets[-1]), np.ones(offsets[-1]))

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored cell."""
        return np.repeat(np.arange(self.height), self.lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter cells by a boolean mask, preserving the number of rows."""
        return SparseRows(
            lengths_to_offsets(mask)[self.offsets],
            self.columns[mask],
            self.values[mask],
        )

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = lengths_to_offsets(lengths)
        cell_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        )
        return SparseRows(
            offsets, self.columns[cell_indices], self.values[cell_indices]
        )

    def keep_columns(self, column_indices: np.ndarray, width: int) -> Self:
        """Select ``column_indices`` out of ``width`` columns and reindex them from 0."""
        positions = np.full(width, -1)
        positions[column_indices] = np.arange(len(column_indices))
        reindexed = self._replace(columns=positions[self.columns])
        return reindexed.where(reindexed.columns >= 0)

    def transposed(self) -> tuple[np.ndarray, Self]:
        """Return the non-empty column indices in ascending order, and those columns as rows."""
        return group_cells(self.columns, self.owners, self.values)

    def stacks(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of equal-length, non-empty rows with a (rows, length) array of cell indices.

        Each block can use one batched matrix product instead of a Python loop. ``width`` is the
        number of doubles that the caller gathers per cell.
        """
        lengths = self.lengths
        order = np.argsort(lengths)
        for row_indices in np.split(order, run_starts(lengths[order]))[1:]:
            length = lengths[row_indices[0]]
            if length:
                block_size = max(1, _STACK_ENTRIES // (length * max(width, 1)))
                for start in range(0, len(row_indices), block_size):
                    block = row_indices[start : start + block_size]
                    yield block, self.offsets[block, None] + np.arange(length)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Compute the sparse-dense matrix product ``self @ dense``."""
        product = np.zeros((self.height, dense.shape[1]))
        for row_indices, cell_indices in self.stacks(dense.shape[1]):
            vectors = dense.take(self.columns[cell_indices], axis=0)
            product[row_indices] = (self.values[cell_indices][:, None] @ vectors)[:, 0]
        return product

    def scores(self, row_vectors: np.ndarray, column_vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of the row and column vectors for each stored cell."""
        scores = np.empty(len(self.values))
        for row_indices, cell_indices in self.stacks(row_vectors.shape[1]):
            vectors = column_vectors.take(self.columns[cell_indices], axis=0)
            scores[cell_indices] = (vectors @ row_vectors[row_indices, :, None])[
                :, :, 0
            ]
        return scores


def group_cells(
    keys: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, SparseRows]:
    """Group cells by key, returning the distinct keys in ascending order and one row per key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    rows = SparseRows(np.append(starts, len(keys)), columns[order], values[order])
    return keys[order[starts]].astype(np.int64), rows


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), dtype=bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def merge_sums_across_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the sums of ids that span batch boundaries. Input must be sorted by id."""
    pending_ids = pending_sums = None
    for ids, sums in batches:
        if pending_ids is not None:
            if pending_ids[-1] == ids[0]:
                sums[0] += pending_sums[-1]
                pending_ids = pending_ids[:-1]
                pending_sums = pending_sums[:-1]
            if len(pending_ids):
                yield pending_ids, pending_sums
        pending_ids, pending_sums = ids, sums
    if pending_ids is not None:
        yield pending_ids, pending_sums
