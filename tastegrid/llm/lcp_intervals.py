"""Compute each suffix's longest match with an earlier suffix from a suffix array's LCP intervals.

Suffixes that share their first n symbols form an interval of the array. A suffix has a match of
length n if its interval at that depth contains an earlier suffix.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_array
from tastegrid.llm.suffix_array import POSITION_COLUMNS
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize

_MAX_BLOCK_ROWS = 250_000
_BLOCKS_PER_TASK = 8


def longest_earlier_repeats(
    suffixes: DataFrame, blocks_per_merge: int = 2_048
) -> DataFrame:
    """Replace a ``suffix_array``'s ``lcp`` with ``repeat``, the maximum LCP with an earlier suffix.

    "Earlier" is by sequence, then position. The array is scanned in bounded blocks. If an interval
    reaches a block boundary, only its earliest suffix remains unresolved. Those few rows are
    rescanned in larger blocks, so no interval has to fit in a single task.
    """
    n_rows = suffixes.count()
    n_tasks = Limits.of(suffixes.sparkSession).shuffle_tasks
    block_size = min(pieces(n_rows, _BLOCKS_PER_TASK * n_tasks), _MAX_BLOCK_ROWS)
    pending = suffixes.withColumns({"repeat": F.lit(0), "is_open": F.lit(True)})
    resolved = []
    while True:
        blocks = pending.withColumn("block", F.expr(f"order DIV {block_size}"))
        schema = blocks.schema.toNullable()
        scanned = materialize(blocks.groupBy("block").applyInArrow(_scan, schema))
        if block_size >= n_rows:
            return reduce(DataFrame.union, resolved, scanned).drop(
                "lcp", "is_open", "block"
            )
        resolved.append(scanned.where("NOT is_open"))
        pending = scanned.where("is_open")
        block_size = block_size * blocks_per_merge


def _scan(block: pa.Table) -> pa.Table:
    """Update ``repeat`` in a block and recompute ``lcp`` between consecutive unresolved rows."""
    block = block.sort_by("order")
    positions = block.select(POSITION_COLUMNS).flatten()
    indices = pc.sort_indices(
        positions, [(name, "ascending") for name in positions.column_names]
    )
    position_ranks = np.argsort(to_array(indices)).tolist()
    lcp = to_array(block["lcp"]).copy()
    from_left, open_right = _scan_lcp_intervals(position_ranks, lcp.tolist())
    from_right, open_left = _scan_lcp_intervals(
        position_ranks[::-1], [0, *lcp[:0:-1].tolist()]
    )

    is_open = np.isin(position_ranks, open_left + open_right)
    open_rows = np.flatnonzero(is_open)
    lcp[open_rows] = np.minimum.reduceat(lcp, np.append(0, open_rows[:-1] + 1))
    repeat = np.max([to_array(block["repeat"]), from_left, from_right[::-1]], axis=0)
    updates = {"lcp": lcp, "repeat": repeat.astype(np.int32), "is_open": is_open}
    return pa.table(dict(zip(block.column_names, block.columns)) | updates)


def _scan_lcp_intervals(
    position_ranks: Sequence[int], lcps: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return each row's maximum LCP with an earlier suffix in prior rows, and the unresolved ranks.

    The stack holds the intervals enclosing the current row as (depth, rank of earliest suffix).
    """
    match_lengths, stack = [], []
    for rank, lcp in zip(position_ranks, lcps):
        min_rank = None
        while stack and stack[-1][0] >= lcp:
            _, min_rank = stack.pop()
        if min_rank is not None and lcp:
            stack.append((lcp, min_rank))
        while stack and stack[-1][1] > rank:
            stack.pop()
        match_lengths.append(stack[-1][0] if stack else 0)
        stack.append((math.inf, rank))
    return match_lengths, [rank for _, rank in stack]
