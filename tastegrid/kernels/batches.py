"""Conversions between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Arrays derived from a batch use roughly 20x its size, in each Python worker on an executor.
_TARGET_BATCH_BYTES = 4 << 20
_WINDOW_ROWS = 10_000


def rebatch(batches: Iterable[pa.RecordBatch], size_factor: int = 1) -> Batches:
    """Split and coalesce batches into non-empty batches of bounded size.

    ``size_factor`` scales the default byte and row limits. A single row may exceed the byte limit.
    """
    max_bytes = size_factor * _TARGET_BATCH_BYTES
    max_rows = size_factor * _WINDOW_ROWS

    def split_batch(batch: pa.RecordBatch) -> Batches:
        if batch.num_rows > 1 and (
            batch.nbytes > max_bytes or batch.num_rows > max_rows
        ):
            yield from split_batch(batch[: batch.num_rows // 2])
            yield from split_batch(batch[batch.num_rows // 2 :])
        elif batch.num_rows:
            yield batch

    buffer, num_bytes, num_rows = [], 0, 0
    for chunk in chain.from_iterable(map(split_batch, batches)):
        if buffer and (
            num_bytes + chunk.nbytes > max_bytes or num_rows + chunk.num_rows > max_rows
        ):
            yield pa.concat_batches(buffer)
            buffer, num_bytes, num_rows = [], 0, 0
        buffer.append(chunk)
        num_bytes += chunk.nbytes
        num_rows += chunk.num_rows
    if buffer:
        yield pa.concat_batches(buffer)


def to_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of scalars to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return to_array(pc.list_value_length(column).fill_null(0))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into one array, replacing null elements with 0."""
    return to_array(pc.list_flatten(column).fill_null(0))


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a vector column to a matrix, replacing null vectors with zeros."""
    is_valid = to_array(column.is_valid())
    if np.any(list_lengths(column)[is_valid] != width):
        raise ValueError(f"expected vectors of {width} entries")
    values = flatten_lists(column).reshape(is_valid.sum(), width)
    if is_valid.all():
        return values
    matrix = np.zeros((len(column), width))
    matrix[is_valid] = values
    return matrix


def to_sorted_vectors(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``id`` and ``factors`` columns as arrays, sorted by ascending id."""
    ids = to_array(rows["id"])
    order = np.argsort(ids)
    return ids[order], to_matrix(rows["factors"], width)[order]


def to_lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values.ravel()
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one vector per row."""
    return to_lists(np.full(len(matrix), matrix.shape[1]), matrix)


def to_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch from named columns, converting matrices to vector columns."""

    def to_column(values: np.ndarray | pa.Array) -> np.ndarray | pa.Array:
        return to_vectors(values) if getattr(values, "ndim", 1) == 2 else values

    return pa.record_batch(
        {name: to_column(values) for name, values in columns.items()}
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_id_positions(
    ids: np.ndarray, lookup_ids: np.ndarray, missing: int | None = None
) -> np.ndarray:
    """Return each lookup id's index in ``ids``. Unknown ids get ``missing``, or raise if unset."""
    positions = pc.index_in(pa.array(lookup_ids), value_set=pa.array(ids))
    if missing is not None:
        positions = positions.fill_null(missing)
    if positions.null_count:
        raise ValueError("found an id that is not in the catalogue")
    return to_array(positions)
