"""Approximate top-k search using clusters of similar queries, each with a candidate shortlist."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tastegrid.kernels.centres import nearest_centres, seed_centres, unit_rows
from tastegrid.kernels.ranking import Matches, find_top_k_matches
from tastegrid.kernels.sparse import SparseRows

_GROUPS = 48
_QUERIES_PER_GROUP = 40
_CLUSTERING_ITERATIONS = 5
# Clusters with fewer ground-truth matches than this cannot be calibrated and are dropped.
_MIN_ANSWERS = 100
# Keeps borderline candidates on the shortlist regardless of floating-point summation order.
_TOLERANCE = 1e-9


class Shortlists(NamedTuple):
    """Cluster centres, and the minimum score against each for a candidate to be shortlisted."""

    centres: np.ndarray
    floors: np.ndarray

    @classmethod
    def calibrated(
        cls,
        sample: np.ndarray,
        queries: np.ndarray,
        matches: np.ndarray,
        recall: float,
        seed: int,
    ) -> Self:
        """Cluster a ``sample`` of queries and calibrate score thresholds to the target ``recall``.

        ``queries`` are held out from the sample and paired by row with ground-truth ``matches``.
        """
        num_clusters = min(_GROUPS, max(1, len(sample) // _QUERIES_PER_GROUP))
        rng = np.random.default_rng(seed)
        _, centres = seed_centres(
            unit_rows(sample), num_clusters, _CLUSTERING_ITERATIONS, rng
        )
        thresholds = np.full(len(centres), -np.inf)
        if len(queries) < _MIN_ANSWERS:
            return cls(centres, thresholds)
        counts = np.bincount(
            cls(centres, thresholds).groups_of(queries), minlength=len(centres)
        )
        centres = centres[counts >= min(_MIN_ANSWERS, counts.max())]
        labels = cls(centres, thresholds).groups_of(queries)
        scores = (centres[labels] * matches).sum(axis=1)
        thresholds = np.array(
            [np.quantile(scores[labels == c], 1 - recall) for c in np.unique(labels)]
        )
        return cls(centres, thresholds - _TOLERANCE * np.abs(scores).max())

    def groups_of(self, queries: np.ndarray) -> np.ndarray:
        return nearest_centres(unit_rows(queries), self.centres)[:, 0]

    def listed(self, candidates: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the shortlisted candidates for each cluster."""
        return self.centres @ candidates.T >= self.floors[:, None]

    def search(
        self, queries: np.ndarray, candidates: np.ndarray, k: int, excluded: SparseRows
    ) -> Iterator[Matches]:
        """Yield ``find_top_k_matches`` results per cluster shortlist. Queries must be non-zero."""
        labels = self.groups_of(queries)
        for cluster, is_shortlisted in enumerate(self.listed(candidates)):
            rows = np.flatnonzero(labels == cluster)
            shortlist = np.flatnonzero(is_shortlisted)
            if len(rows) and len(shortlist):
                matches = find_top_k_matches(
                    queries[rows], candidates, k, excluded.take(rows), shortlist
                )
                yield matches._replace(rows=rows[matches.rows])
