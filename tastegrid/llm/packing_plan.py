"""Bin packing by linear grouping, planned from the histogram of chunk lengths alone.

Uses the scheme of Fernandez de la Vega and Lueker (Combinatorica 1981). Plan size depends on the
capacity rather than the number of chunks, because sequences with the same chunk lengths are stored
as one *pattern* with a count.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

GROUPS = 512

# Stop once the number of sequences is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A sequence layout with ``copies[n]`` chunks of length n, repeated ``sequences`` times."""

    copies: Counter[int]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * copies for length, copies in self.copies.items())


def plan_patterns(
    histogram: dict[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = 0.25,
) -> list[PackingPattern]:
    """Pack ``histogram[n]`` chunks of each length n into sequences of at most ``capacity`` tokens.

    Lengths above ``small_share * capacity`` are rounded up within ``groups`` equal-count groups
    and packed using the best configurations of the rounded sizes. The actual lengths are then
    substituted back, and best fit adds the small chunks and any left over from rounding down the
    fractional solution.
    """
    unpacked = Counter(histogram)
    large_lengths = sorted(
        (n for n in histogram if small_share * capacity < n < capacity), reverse=True
    )
    patterns = []
    if large_lengths:
        counts = np.array([histogram[length] for length in large_lengths])
        patterns = list(_pack_large(np.array(large_lengths), counts, capacity, groups))
    for pattern in patterns:
        unpacked.subtract(
            {n: copies * pattern.sequences for n, copies in pattern.copies.items()}
        )
    return best_fit(patterns, unpacked, capacity)


def best_fit(
    patterns: list[PackingPattern], unpacked: Counter[int], capacity: int
) -> list[PackingPattern]:
    """Apply best-fit decreasing: add each chunk, longest first, to the fullest sequence it fits."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    for pattern in patterns:
        by_free_space[capacity - pattern.tokens].append(pattern)
    for length, remaining in sorted(unpacked.items(), reverse=True):
        while remaining:
            free_space = next(
                (n for n in range(length, capacity) if by_free_space[n]), capacity
            )
            contents, num_available = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (Counter(), remaining)
            )
            # A sequence that receives a chunk remains the best fit until it runs out of space.
            copies = min(free_space // length, remaining)
            num_filled = min(num_available, remaining // copies)
            by_free_space[free_space - copies * length].append(
                PackingPattern(contents + Counter({length: copies}), num_filled)
            )
            if free_space < capacity and num_filled < num_available:
                by_free_space[free_space].append(
                    PackingPattern(contents, num_available - num_filled)
                )
            remaining -= copies * num_filled
    return [pattern for bucket in by_free_space for pattern in bucket]


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of chunk counts per size) and their fractional usage counts.

    Solves the cutting-stock LP by the simplex method with column generation: a knapsack over the
    dual prices finds the next configuration (Gilmore and Gomory, Operations Research 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly to prevent the simplex method from cycling on ties.
    jitter = np.random.default_rng(0).random(len(sizes))
    scaled_demands = demands / demands.sum() * (1 + _OPTIMALITY_GAP * jitter / 10)
    lower_bound = scaled_demands @ sizes / capacity
    while True:
        solution = inverse @ scaled_demands
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / max(prices @ entering, 1))
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            return basis, np.maximum(inverse @ demands, 0)
        direction = inverse @ entering
        ratios = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the count of each size that maximizes the total price within ``capacity``."""
    # The first half of the DP table represents negative capacities. Capacities that differ by less
    # than the smallest size are computed together.
    dp = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    step = sizes.min()
    windows = np.lib.stride_tricks.sliding_window_view(dp, step)
    for start in range(capacity + step, len(dp), step):
        best = (windows[start - sizes] + prices[:, None]).max(axis=0, initial=0)
        dp[start : start + step] = best[: len(dp) - start]
    counts = np.zeros(len(sizes), np.int64)
    position = len(dp) - 1
    while dp[position] > 0:
        size_index = (dp[position - sizes] + prices).argmax()
        counts[size_index] += 1
        position -= sizes[size_index]
    return counts


def _pack_large(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, groups: int
) -> Iterator[PackingPattern]:
    """Rank large chunks longest first and assign a range of ranks to each configuration slot."""
    end_ranks = np.cumsum(counts)
    group_starts = np.unique(np.arange(groups) * end_ranks[-1] // groups)
    rounded = lengths[end_ranks.searchsorted(group_starts, "right")]
    is_new_size = np.diff(rounded, prepend=0) != 0
    sizes, cursors = rounded[is_new_size], group_starts[is_new_size]
    group_ends = np.append(cursors[1:], end_ranks[-1])

    for configuration, usage in zip(
        *solve_cutting_stock(sizes, group_ends - cursors, capacity)
    ):
        used_groups = np.flatnonzero(configuration)
        num_sequences = min(
            int(usage + 1e-6),
            *((group_ends - cursors)[used_groups] // configuration[used_groups])
        )
        if not num_sequences:
            continue
        ranks = np.concatenate(
            [
                cursors[g] + num_sequences * np.arange(configuration[g])
                for g in used_groups
            ]
        )
        cursors += num_sequences * configuration
        while num_sequences:
            length_indices = end_ranks.searchsorted(ranks, "right")
            repeats = min(num_sequences, (end_ranks[length_indices] - ranks).min())
            yield PackingPattern(
                Counter(lengths[length_indices].tolist()), int(repeats)
            )
            ranks, num_sequences = ranks + repeats, num_sequences - repeats
