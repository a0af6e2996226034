"""Persisted factor model with incremental updates whose cost scales with the affected data."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.ridge import ImplicitLoss
from tastegrid.operators.audience_sums import (
    compute_audience_sums,
    solve_from_sums,
    get_sums_width,
)
from tastegrid.operators.factors import attach_factors, gram_matrix, filter_by_ids
from tastegrid.operators.least_squares import solve_side
from tastegrid.operators.plays import PAIR_KEY
from tastegrid.operators.reduction import sum_by_id
from tastegrid.runtime.limits import Limits
from tastegrid.runtime.scratch import materialize
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.stored_matrix import StoredMatrix
from tastegrid.sources.tables import Tables

_SONG_SUMS_TABLE = "song_sums"
# Recompute the sums after this many incremental batches to limit accumulated rounding error.
_BATCHES_PER_REBUILD = 10_000


class LiveModel:
    """Maintains the ``users`` and ``songs`` tables of a matrix's store. The caller must commit.

    Each song's audience sums and both Gram matrices are also stored and updated with deltas. A
    batch therefore reads only its own listeners' cells, never a song's full audience.
    """

    def __init__(self, tables: Tables, matrix: StoredMatrix, reg: float):
        self._tables = tables
        self._matrix = matrix
        self._store = matrix.store
        self._rank = tables.rank
        self._loss = ImplicitLoss(reg)

    @property
    def is_stale(self) -> bool:
        """Whether the sums are missing or predate the last full recomputation of matrix stats."""
        return self._store.facts.get("sums_recounts") != self._matrix.recounts

    def rebuild(self) -> None:
        """Drop unknown ids, load new ids' vectors from the input tables and recompute all sums."""
        store = self._store
        stats = self._matrix.stats
        limits = Limits.of(self._store.spark)

        def rebuild_side(side: str, ids: DataFrame, n_ids: int) -> None:
            name = f"{side}s"
            vectors = _tag_with_batch(self._tables.play_factors(side), None)
            if name in store:
                vectors = store.read(name).union(
                    vectors.join(store.read(name), "id", "left_anti")
                )
            store.put_keyed(
                name, filter_by_ids(vectors, ids), ["id"], limits.partitions(n_ids)
            )
            store.facts[f"{side}_gram"] = gram_matrix(
                store.read(name), self._rank
            ).tolist()

        rebuild_users = partial(
            rebuild_side, "user", self._tables.listeners, stats.listeners
        )
        run_concurrently(
            store.spark,
            [
                rebuild_users,
                partial(rebuild_side, "song", self._tables.songs, stats.songs),
            ],
        )
        audiences = _join_signed_user_factors(
            self._matrix.cells, "play_count", store.read("users")
        )
        store.put_keyed(
            _SONG_SUMS_TABLE,
            self._summed(audiences),
            ["id"],
            limits.partitions(stats.songs),
        )
        store.facts["sums_recounts"] = self._matrix.recounts

    def absorb(self, changes: DataFrame, batch_id: int) -> None:
        """Re-solve song vectors, then listener vectors, for the latest merge's ``changes``."""
        users, songs = (_distinct_ids(changes, id_col) for id_col in PAIR_KEY)
        user_cells = self._matrix.cells_of(users.toDF("user_id"))
        cells = materialize(user_cells.select(*PAIR_KEY, "play_count"))
        played_songs = _distinct_ids(cells, "song_id")
        if self.is_stale or (batch_id + 1) % _BATCHES_PER_REBUILD == 0:
            self.rebuild()
            changes = changes.limit(0)
        old_factors = materialize(self._store.read("users", matching=users))
        count_deltas = _join_signed_user_factors(
            changes, "explode(array(play_count, -replaced_count))", old_factors
        )
        count_delta_sums = materialize(self._summed(count_deltas))

        alpha = self._matrix.stats.scale
        facts = self._store.facts
        sums = materialize(self._moved_sums(songs, count_delta_sums))
        solved = solve_from_sums(sums, np.array(facts["user_gram"]), alpha, self._loss)
        self._replace(
            "song", self._store.read("songs", matching=songs), solved, batch_id
        )

        weights = cells.withColumn("value", F.col("play_count") * alpha)
        song_factors = self._store.read("songs", matching=played_songs)
        gram = np.array(facts["song_gram"])
        solved = solve_side(
            weights, materialize(song_factors), "user", self._loss, self._rank, gram
        )
        new_factors = self._replace("user", old_factors, solved, batch_id)

        factor_delta_sums = self._summed(
            _build_factor_deltas(cells, old_factors, new_factors)
        )
        self._store.upsert(
            _SONG_SUMS_TABLE,
            self._moved_sums(played_songs, count_delta_sums.union(factor_delta_sums)),
            ["id"],
        )

    def _summed(self, cells_with_factors: DataFrame) -> DataFrame:
        """Sum by song in a few large tasks, as each shuffles partial sums for all its songs."""
        n_tasks = Limits.of(self._store.spark).tasks(self._matrix.stats.listeners)
        return compute_audience_sums(cells_with_factors.coalesce(n_tasks), self._rank)

    def _moved_sums(self, songs: DataFrame, deltas: DataFrame) -> DataFrame:
        stored = self._store.read(_SONG_SUMS_TABLE, matching=songs)
        return sum_by_id(stored.union(deltas), get_sums_width(self._rank))

    def _replace(
        self, side: str, old_factors: DataFrame, solved: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert ``solved`` over ``old_factors``, update the Gram matrix and return the new rows."""
        store, name = self._store, f"{side}s"
        new_factors = store.upsert(
            name, _tag_with_batch(solved, batch_id), ["id"]
        ).read_added(name)
        gram_jobs = [
            partial(gram_matrix, vectors, self._rank)
            for vectors in (old_factors, new_factors)
        ]
        removed, added = run_concurrently(store.spark, gram_jobs)
        store.facts[f"{side}_gram"] = (
            store.facts[f"{side}_gram"] - removed + added
        ).tolist()
        return new_factors


def _distinct_ids(cells: DataFrame, id_col: str) -> DataFrame:
    return materialize(cells.select(F.col(id_col).alias("id")).distinct())


def _join_signed_user_factors(
    cells: DataFrame, count_expr: str, user_factors: DataFrame
) -> DataFrame:
    """Join listener vectors to cells whose signed ``count_expr`` is non-null, keyed by song."""
    signed_cells = cells.selectExpr(*PAIR_KEY, f"{count_expr} AS value").where(
        "value IS NOT NULL"
    )
    return attach_factors(signed_cells, user_factors, "song")


def _build_factor_deltas(
    cells: DataFrame, old_factors: DataFrame, new_factors: DataFrame
) -> DataFrame:
    """Retract each cell's old listener vector and add the new one, joining the cells only once."""
    paired = new_factors.join(
        old_factors.selectExpr("id", "factors AS old"), "id", "left"
    )
    cells_with_factors = _join_signed_user_factors(
        cells, "play_count", paired.withColumn("factors", F.array("old", "factors"))
    )
    delta_expr = "stack(2, -value, factors[0], value, factors[1]) AS (value, factors)"
    return cells_with_factors.selectExpr("id", delta_expr)


def _tag_with_batch(factors: DataFrame, batch_id: int | None) -> DataFrame:
    return factors.select(
        "id", "factors", F.lit(batch_id).cast("bigint").alias("batch")
    )
