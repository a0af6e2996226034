"""Top-k search by dot product within one tile of queries and candidates."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from tastegrid.kernels.sparse import SparseRows

# Blocks of about this many elements fit in a CPU core's cache.
_BLOCK_ENTRIES = 1 << 18
_MIN_BLOCK_ROWS = 16
_LANES_PER_RESULT = 16


class Matches(NamedTuple):
    """Selected (row, column) indices, with their scores and 1-based ranks within each row."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray
    places: np.ndarray

    @classmethod
    def concatenate(cls, parts: Iterable[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))


def find_top_k_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    excluded: SparseRows | None = None,
    subset: np.ndarray | None = None,
) -> Matches:
    """Return each query's top ``k`` candidates, optionally restricted to the ``subset`` indices.

    Ties go to the earlier candidate. A matrix product can score identical vectors slightly
    differently, so it is only used for shortlisting, in float32 with a margin for rounding error.
    The shortlist is then rescored pairwise.
    """
    excluded = SparseRows.empty(len(queries)) if excluded is None else excluded
    subset = (
        _drop_excess_duplicates(candidates, k, excluded) if subset is None else subset
    )
    candidates, excluded = candidates[subset], excluded.keep_columns(
        subset, len(candidates)
    )

    tiny = np.finfo(float).tiny
    queries_f32 = np.float32(
        queries / np.abs(queries).max(axis=1, keepdims=True, initial=tiny)
    )
    candidates_f32 = np.float32(candidates / np.abs(candidates).max(initial=tiny))
    error_bound = (queries.shape[1] + 4) * np.finfo(np.float32).eps
    margins = error_bound * np.abs(queries_f32).sum(axis=1)
    matches = []
    for block, scores in score_blocks(queries_f32, candidates_f32, excluded):
        rows, columns = shortlist_candidates(scores, k, margins[block])
        exact_scores = _pair_scores(queries, block[rows], candidates, columns)
        matches.append(first_places(block[rows], subset[columns], exact_scores, k))
    return Matches.concatenate(matches)


def score_blocks(
    queries: np.ndarray, candidates: np.ndarray, excluded: SparseRows
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query indices with scores for all candidates; excluded pairs score -inf."""
    block_size = max(_MIN_BLOCK_ROWS, _BLOCK_ENTRIES // max(len(candidates), 1))
    candidates_t = np.ascontiguousarray(candidates.T)
    for start in range(0, len(queries), block_size):
        rows = np.arange(start, min(start + block_size, len(queries)))
        scores = queries[rows] @ candidates_t
        block_excluded = excluded.take(rows)
        scores[block_excluded.owners, block_excluded.columns] = -np.inf
        yield rows, scores


def shortlist_candidates(
    scores: np.ndarray, k: int, margins: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices covering at least all finite scores within a row's margin of its top ``k``."""
    num_rows, num_columns = scores.shape
    thresholds = np.full(num_rows, np.finfo(scores.dtype).min)
    if num_columns > k:
        # The k-th largest lane maximum is a lower bound on the row's k-th largest score.
        lanes = min(num_columns, _LANES_PER_RESULT * k)
        maxima = (
            scores[:, : num_columns - num_columns % lanes]
            .reshape(num_rows, -1, lanes)
            .max(axis=1)
        )
        thresholds = np.maximum(
            thresholds, np.partition(maxima, -k, axis=1)[:, -k] - margins
        )
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), max(num_columns, 1))


def first_places(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> Matches:
    """Select the top ``k`` scores per row. Input must be sorted by row, then column."""
    order = np.lexsort((-scores, rows))
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    selected = order[ranks <= k]
    return Matches(
        rows[selected],
        columns[selected],
        scores[selected],
        ranks[ranks <= k].astype(np.int32),
    )


def _pair_scores(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(rows))
    block_size = max(1, _BLOCK_ENTRIES // queries.shape[1])
    for start in range(0, len(rows), block_size):
        block = slice(start, start + block_size)
        products = queries.take(rows[block], axis=0) * candidates.take(
            columns[block], axis=0
        )
        scores[block] += products.sum(axis=1)
    return scores


def _drop_excess_duplicates(
    candidates: np.ndarray, k: int, excluded: SparseRows
) -> np.ndarray:
    """Return candidate indices, keeping enough duplicates to fill any top ``k`` after exclusions.

    Duplicates tie for every query, so a large group would otherwise be shortlisted whole each time.
    """
    order = np.argsort(candidates.sum(axis=1), kind="stable")
    groups = np.cumsum(np.diff(candidates[order], axis=0, prepend=np.nan).any(axis=1))
    index_in_group = np.empty_like(order)
    group_sizes = np.empty_like(order)
    index_in_group[order] = np.arange(len(order)) - np.searchsorted(groups, groups)
    group_sizes[order] = np.bincount(groups)[groups]
    limit = k
    while True:
        is_representative = (index_in_group < limit) & (group_sizes > limit)
        if (
            excluded.where(is_representative[excluded.columns]).lengths.max() + k
            <= limit
        ):
            return np.flatnonzero(index_in_group < limit)
        limit *= 2
