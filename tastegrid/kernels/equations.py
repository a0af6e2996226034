"""Build normal equations for ids whose cells are spread across many tasks.

Each task pre-aggregates an id's cells into one partial row, so a hot key (a hit song) shuffles no
more data than any other frequent key. After the shuffle, the partial rows are summed by id.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import (
    Batches,
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    find_id_positions,
    to_array,
    to_batch,
    to_lists,
)
from tastegrid.kernels.ridge import Loss, solve_batch
from tastegrid.kernels.sparse import SparseRows, merge_sums_across_batches, run_starts

# A partial row populates whichever array is shorter. ``cells`` holds each cell's vector and value.
# ``sums`` holds the ``NormalEquations`` fields in order, with only the upper triangle of ``left``.
PARTIAL_SCHEMA = "id bigint, sums array<double>, cells array<double>"

_MERGE_ENTRIES = 1 << 19
_BUFFER_BYTES = 96 << 20
_MERGES_PER_BUFFER = 8

_Rows = TypeVar("_Rows", np.ndarray, pa.RecordBatch)


class NormalEquations(NamedTuple):
    """Per-id cell count, sum of squared values, ``sum(target f)`` and ``sum(weight f f')``."""

    ids: np.ndarray
    cells: np.ndarray
    squares: np.ndarray
    right: np.ndarray
    left: np.ndarray

    def systems(self, loss: Loss, gram: np.ndarray) -> np.ndarray:
        """Return the full left-hand sides, given the Gram matrix of the fixed factors."""
        return self.left + loss.share(self.cells)[:, None, None] * loss.base(gram)

    def solve(self, loss: Loss, gram: np.ndarray) -> np.ndarray:
        """Solve for the factor vector that minimises the loss for each id."""
        return solve_batch(self.systems(loss, gram), self.right[:, :, None])[:, :, 0]


def build_partials(
    ids: np.ndarray, rows: SparseRows, fixed: np.ndarray, loss: Loss
) -> pa.RecordBatch:
    """Build one partial row per id from the corresponding sparse row."""
    rank = fixed.shape[1]
    cell_lengths = rows.lengths * (rank + 1)
    should_aggregate = cell_lengths > _sums_width(rank)
    raw_rows = rows.take(np.flatnonzero(~should_aggregate))
    sums = _sum_cells(rows.take(np.flatnonzero(should_aggregate)), fixed, loss)
    cells = np.column_stack([fixed.take(raw_rows.columns, axis=0), raw_rows.values])
    return to_batch(
        id=ids,
        sums=to_lists(should_aggregate * _sums_width(rank), sums),
        cells=to_lists(~should_aggregate * cell_lengths, cells),
    )


def partials_from_sums(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Build partial rows from aggregated sums, leaving ``cells`` empty."""
    return to_batch(id=ids, sums=sums, cells=np.empty((len(ids), 0)))


class Combiner:
    """Map-side combiner that merges a task's partial rows by id in a bounded buffer.

    Half of the buffer holds pending rows until an id's rows outgrow its aggregated sums. They are
    then added in place to running sums in the other half. Rows that do not fit are emitted.
    """

    def __init__(self, rank: int, loss: Loss):
        self._rank = rank
        self._loss = loss
        self._width = _sums_width(rank)
        self._ids = np.empty(0, dtype=np.int64)
        self._sums = np.zeros((_BUFFER_BYTES // (2 * 8 * self._width), self._width))
        self._waiting: list[pa.RecordBatch] = []
        self._new_bytes = 0

    def add(self, batch: pa.RecordBatch) -> Batches:
        """Buffer a batch of partial rows and yield any rows evicted from the buffer."""
        self._waiting.append(batch)
        self._new_bytes += batch.nbytes
        if self._new_bytes >= _BUFFER_BYTES // _MERGES_PER_BUFFER:
            yield from self._merge_waiting()
            if sum(pending.nbytes for pending in self._waiting) > _BUFFER_BYTES // 2:
                yield from self._waiting
                self._waiting = []

    def add_cells(
        self, ids: np.ndarray, rows: SparseRows, fixed: np.ndarray
    ) -> Batches:
        """Update existing running sums in place; ``add`` other ids via ``build_partials``."""
        slots = find_id_positions(self._ids, ids, missing=-1)
        length_order = np.argsort(rows.lengths)
        for chunk in _slice_rows(length_order[slots[length_order] >= 0], self._rank):
            self._sums[slots[chunk]] += _sum_cells(rows.take(chunk), fixed, self._loss)
        for chunk in _slice_rows(
            length_order[slots[length_order] < 0][::-1], self._rank
        ):
            yield from self.add(
                build_partials(ids[chunk], rows.take(chunk), fixed, self._loss)
            )

    def finish(self) -> Batches:
        """Flush the buffer. Each id with running sums is flushed as a single row."""
        yield from self._merge_waiting(is_last=True)
        yield from self._waiting
        for chunk in _slice_rows(np.arange(len(self._ids)), self._rank):
            yield partials_from_sums(self._ids[chunk], self._sums[chunk])

    def _merge_waiting(self, is_last: bool = False) -> Batches:
        if not self._waiting:
            return
        rows, self._waiting, self._new_bytes = pa.concat_batches(self._waiting), [], 0
        ids, id_indices = np.unique(to_array(rows["id"]), return_inverse=True)
        sizes = np.bincount(
            id_indices, list_lengths(rows["sums"]) + list_lengths(rows["cells"])
        )
        should_merge = ((sizes >= self._width) | (is_last & np.isin(ids, self._ids)))[
            id_indices
        ]
        # Process the ids with the most buffered data first, so that they get the remaining slots.
        order = np.lexsort((id_indices, -sizes[id_indices]))
        batches_to_merge = map(
            rows.take, _slice_rows(order[should_merge[order]], self._rank)
        )
        for ids, sums in _sum_partials(batches_to_merge, self._rank, self._loss):
            self._ids = np.append(self._ids, ids[~np.isin(ids, self._ids)])[
                : len(self._sums)
            ]
            slots = find_id_positions(self._ids, ids, missing=-1)
            self._sums[slots[slots >= 0]] += sums[slots >= 0]
            if (slots < 0).any():
                yield partials_from_sums(ids[slots < 0], sums[slots < 0])
        if not should_merge.all():
            self._waiting = [rows.filter(~should_merge)]


def combine_partials(
    partials: Iterable[pa.RecordBatch], rank: int, loss: Loss
) -> Batches:
    """Pre-aggregate one task's partial rows with a ``Combiner``."""
    combiner = Combiner(rank, loss)
    for batch in partials:
        yield from combiner.add(batch)
    yield from combiner.finish()


def merge(
    partials: Iterable[pa.RecordBatch], rank: int, loss: Loss
) -> Iterator[NormalEquations]:
    """Sum partial rows into bounded batches of normal equations. Input must be sorted by id."""
    upper = np.triu_indices(rank)
    positions = np.empty((rank, rank), dtype=np.intp)
    positions[upper] = positions.T[upper] = np.arange(2 + rank, _sums_width(rank))
    for ids, sums in _sum_partials(partials, rank, loss):
        counts = sums[:, 0].astype(np.int64)
        sum_squares = sums[:, 1]
        rhs = sums[:, 2 : 2 + rank]
        yield NormalEquations(
            ids, counts, sum_squares, rhs, sums.take(positions, axis=1)
        )


def _sums_width(rank: int) -> int:
    return 2 + rank + rank * (rank + 1) // 2


def _sum_cells(rows: SparseRows, fixed: np.ndarray, loss: Loss) -> np.ndarray:
    rank = fixed.shape[1]
    upper = np.ravel_multi_index(np.triu_indices(rank), (rank, rank))
    weights, targets = loss.terms(rows.values)
    sums = np.zeros((rows.height, _sums_width(rank)))
    sums[:, 0], sums[:, 1] = rows.lengths, np.bincount(
        rows.owners, rows.values**2, rows.height
    )
    for row_indices, cell_indices in rows.stacks(rank):
        vectors = fixed[rows.columns[cell_indices]]
        sums[row_indices, 2 : 2 + rank] = (targets[cell_indices][:, None] @ vectors)[
            :, 0
        ]
        lhs = vectors.mT @ (vectors * weights[cell_indices, None])
        sums[row_indices, 2 + rank :] = lhs.reshape(len(row_indices), -1).take(
            upper, axis=1
        )
    return sums


def _sum_partials(
    partials: Iterable[pa.RecordBatch], rank: int, loss: Loss
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def sum_by_id(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = to_array(batch["id"])
        starts = run_starts(ids)
        sum_runs, sums = _entries_by_run(batch["sums"], starts, _sums_width(rank))
        cell_runs, cells = _entries_by_run(batch["cells"], starts, rank + 1)
        cell_sums = _sum_cells(
            cell_runs._replace(values=cells[:, -1]), cells[:, :-1], loss
        )
        return ids[starts], cell_sums + sum_runs.times(sums)

    return merge_sums_across_batches(
        sum_by_id(chunk) for batch in partials for chunk in _slice_rows(batch, rank)
    )


def _slice_rows(rows: _Rows, rank: int) -> Iterator[_Rows]:
    """Split rows into chunks to bound the memory needed for one linear system per row."""
    chunk_size = max(1, _MERGE_ENTRIES // rank**2)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _entries_by_run(
    column: pa.Array, starts: np.ndarray, width: int
) -> tuple[SparseRows, np.ndarray]:
    lengths = np.add.reduceat(list_lengths(column) // width, starts)
    return SparseRows.summing(lengths_to_offsets(lengths)), flatten_lists(
        column
    ).reshape(-1, width)
