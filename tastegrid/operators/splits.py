"""Randomly split a cell table into folds of exact sizes, without shuffling the cells.

Each cell gets a random sort key derived from the seed and its ids. Successively finer histograms
locate the keys at the fold boundaries, and cells are assigned by comparison with those keys.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED, random_bits
from tastegrid.operators.plays import PAIR_KEY

TRAIN_FOLD = 1
VALIDATION_FOLD = 2

_RANDOM_KEY_BITS = 60
_HISTOGRAM_BITS = 12


def assign_holdout_folds(
    cells: DataFrame,
    num_cells: int,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column containing ``TRAIN_FOLD`` or ``VALIDATION_FOLD``.

    Exactly ``floor(train_fraction * num_cells)`` cells are assigned to the training fold.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError("train_fraction must lie between 0 and 1")
    train_size = math.floor(Fraction(str(train_fraction)) * num_cells)
    return assign_folds(cells, [train_size, num_cells - train_size], seed)


def assign_equal_folds(
    cells: DataFrame, num_cells: int, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based ``fold`` of equal sizes. Any remainder adds one cell each to the first folds."""
    size, remainder = divmod(num_cells, num_folds)
    return assign_folds(
        cells, [size + (fold < remainder) for fold in range(num_folds)], seed
    )


def assign_folds(
    cells: DataFrame, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based ``fold`` uniformly at random; ``sizes`` must sum to the number of cells."""
    random_key = F.shiftrightunsigned(
        random_bits(seed, *map(F.col, PAIR_KEY)), 64 - _RANDOM_KEY_BITS
    )
    sort_key = F.struct(random_key.alias("draw"), *PAIR_KEY)
    num_cells = sum(sizes)
    positions = [position for position in accumulate(sizes) if position < num_cells]
    fold = F.lit(1)
    for row in _find_split_boundaries(
        cells.select(random_key.alias("draw"), *PAIR_KEY), positions, num_cells
    ):
        boundary = F.struct(
            *(F.lit(row[name]).cast("bigint").alias(name) for name in row.asDict())
        )
        fold += (sort_key >= boundary).cast("int")
    return cells.withColumn("fold", fold)


def _find_split_boundaries(
    sort_keys: DataFrame, positions: list[int], num_cells: int
) -> list[Row]:
    """Return the sort keys at the given positions in ascending order, using radix selection."""
    if not positions:
        return []
    # Each target is a random key's bit prefix and its position among the keys with that prefix.
    targets = [(0, position) for position in positions]
    shift, max_bucket_size = _RANDOM_KEY_BITS, num_cells

    def filter_candidates() -> DataFrame:
        return sort_keys.where(
            F.shiftright("draw", shift).isin([prefix for prefix, _ in targets])
        )

    while max_bucket_size > 1 << _HISTOGRAM_BITS and shift:
        bucket = F.shiftright("draw", shift - _HISTOGRAM_BITS)
        histogram = dict(filter_candidates().groupBy(bucket).count().collect())
        targets = [
            _locate_bucket(prefix, position, histogram) for prefix, position in targets
        ]
        shift, max_bucket_size = shift - _HISTOGRAM_BITS, max(
            histogram[prefix] for prefix, _ in targets
        )
    candidates = sorted(filter_candidates().collect())
    return [
        [row for row in candidates if row.draw >> shift == prefix][position]
        for prefix, position in targets
    ]


def _locate_bucket(
    prefix: int, position: int, histogram: dict[int, int]
) -> tuple[int, int]:
    buckets = sorted(
        bucket for bucket in histogram if bucket >> _HISTOGRAM_BITS == prefix
    )
    starts = list(accumulate((histogram[bucket] for bucket in buckets), initial=0))
    index = bisect_right(starts, position) - 1
    return buckets[index], position - starts[index]
