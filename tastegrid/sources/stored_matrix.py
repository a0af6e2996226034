"""Persisted play matrix, updated incrementally from the live feed and its other input tables."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.errors import sum_or_zero
from tastegrid.operators.lookups import look_up
from tastegrid.operators.plays import (
    PAIR_KEY,
    MatrixStats,
    filter_known_ids,
    get_latest_counts,
)
from tastegrid.runtime.limits import Limits
from tastegrid.runtime.scratch import materialize
from tastegrid.runtime.threads import run_concurrently
from tastegrid.sources.store import Store

CELLS = "cells"

# Recompute the running total once cumulative subtractions exceed this multiple of it, before
# floating-point cancellation can reduce its precision.
_MAX_TURNOVER = 1_000.0


def fingerprint(table: DataFrame) -> list[int | None]:
    """Return the row count, an order-independent checksum and the first column's maximum."""
    return list(
        table.agg(F.count("*"), F.bit_xor(F.xxhash64("*")), F.max(table[0])).first()
    )


class StoredMatrix:
    """Manages a store's ``cells`` table and its ``matrix``, ``alpha`` and ``inputs`` metadata.

    The table holds every pair with a valid count. Ids are validated on read, so adding or removing
    a song needs no rewrite. Each cell stores its raw ``play_count`` and the ``history_count`` from
    the reports alone. Cells with ``is_streamed`` set also store the feed row's ``played_at`` and
    ``update_id``, and the ``replaced_count``. Weights are counts times the stored alpha, so a merge
    rescales all of them without rewriting any. The caller must commit the store.
    """

    def __init__(self, store: Store, listeners: DataFrame, songs: DataFrame):
        self.store = store
        self.listeners = listeners
        self.songs = songs

    @property
    def cells(self) -> DataFrame:
        return self._known(self.store.read(CELLS))

    @property
    def cells_of_known_songs(self) -> DataFrame:
        """Cells filtered by song only. Avoids a shuffle when unknown listeners are acceptable."""
        return self._of_known_songs(self.store.read(CELLS))

    @property
    def stats(self) -> MatrixStats:
        return MatrixStats(**self.store.facts["matrix"])

    @property
    def history_stats(self) -> MatrixStats:
        """Statistics for the historical reports, excluding the feed."""
        return MatrixStats(**self.store.facts["history_matrix"])

    @property
    def recounts(self) -> int:
        """Number of full stats recomputations. Rebuild running sums over cells when it changes."""
        return self.store.facts["recounts"]

    def cells_of(self, users: DataFrame) -> DataFrame:
        """Return the cells of the given listeners, reading only their partitions."""
        known_users = materialize(users.join(self.listeners, "user_id", "left_semi"))
        return self._of_known_songs(self.store.read(CELLS, matching=known_users))

    def open(self, reports: DataFrame) -> bool:
        """Sync with the play-count ``reports`` and the id tables. Return whether any changed."""
        previous = self.store.facts.get("inputs", {})
        history = reports.select("line_id", *PAIR_KEY, "play_count")
        tables = {"listeners": self.listeners, "songs": self.songs, "history": history}
        fingerprints = run_concurrently(
            self.store.spark, [partial(fingerprint, df) for df in tables.values()]
        )
        self.store.facts["inputs"] = current = dict(zip(tables, fingerprints))
        if current == previous:
            return False
        if current["history"] != previous.get("history"):
            self._take_history(history, previous.get("history"))
        self._recount()
        return True

    def merge(self, updates: DataFrame, is_small: bool = True) -> DataFrame | None:
        """Upsert ``updates`` that are newer than the stored cell and return those with known ids.

        Expects the output of ``get_latest_updates``. Returns ``None`` if nothing is newer, such as
        on a replayed batch. If ``is_small``, stored cells are first filtered to the batch's pairs.
        """
        order_key = F.struct("is_streamed", "played_at", "update_id")
        stored = self.store.read(
            CELLS, matching=updates.select(PAIR_KEY) if is_small else None
        ).select(
            *PAIR_KEY,
            "history_count",
            F.col("play_count").alias("replaced_count"),
            order_key.alias("order"),
        )
        candidates = updates.withColumn("is_streamed", F.lit(True)).join(
            stored, PAIR_KEY, "left"
        )
        newer = candidates.where(
            F.col("order").isNull() | (order_key > F.col("order"))
        ).drop("order")
        upserted = self.store.upsert(CELLS, newer, PAIR_KEY).read_added(CELLS)
        changes = self._known(upserted)
        n_changed, n_replaced, added_plays, removed_plays = changes.agg(
            F.count("*"),
            F.count("replaced_count"),
            sum_or_zero(F.col("play_count")),
            sum_or_zero(F.col("replaced_count")),
        ).first()
        if not n_changed and upserted.isEmpty():
            return None

        total = self.stats.total_count + added_plays - removed_plays
        turnover = self.store.facts["turnover"] + removed_plays
        if turnover > _MAX_TURNOVER * total:
            self._recount()
        else:
            n_cells = self.stats.cells + n_changed - n_replaced
            self._record(
                replace(self.stats, cells=n_cells, total_count=total), turnover
            )
        return changes

    def _take_history(
        self, history: DataFrame, old_fingerprint: list[int | None] | None
    ) -> None:
        """Merge reports, incrementally if old ones are unchanged. Feed counts take precedence."""
        is_old = (
            F.col("line_id") <= (old_fingerprint and old_fingerprint[-1])
        ).eqNullSafe(True)
        if old_fingerprint and fingerprint(history.where(is_old)) == old_fingerprint:
            counts = get_latest_counts(history.where(~is_old))
            stored = self.store.read(CELLS, matching=counts.select(PAIR_KEY))
            self.store.upsert(CELLS, _merge_with_streamed(counts, stored), PAIR_KEY)
        else:
            cells = _merge_with_streamed(
                get_latest_counts(history),
                self.store.read(CELLS) if old_fingerprint else None,
            )
            n_listeners, *_ = self.store.facts["inputs"]["listeners"]
            n_partitions = Limits.of(self.store.spark).partitions(n_listeners)
            self.store.put_keyed(CELLS, cells, PAIR_KEY, n_partitions)

    def _known(self, cells: DataFrame) -> DataFrame:
        return filter_known_ids(cells, self.listeners, self.songs)

    def _of_known_songs(self, cells: DataFrame) -> DataFrame:
        known_cells = look_up(
            cells, self.songs, "song_id", "left_semi", size=self.stats.songs
        )
        return known_cells.select(cells.columns)

    def _recount(self) -> None:
        shape = [self.store.facts["inputs"][side][0] for side in ("listeners", "songs")]
        count_cols = F.col("play_count"), F.col("history_count")
        totals = self.cells.agg(
            *(agg(col) for col in count_cols for agg in (F.count, sum_or_zero))
        ).first()
        self._record(MatrixStats(*shape, *totals[:2]), turnover=0.0)
        self.store.facts["history_matrix"] = asdict(MatrixStats(*shape, *totals[2:]))
        self.store.facts["recounts"] = self.store.facts.get("recounts", 0) + 1

    def _record(self, stats: MatrixStats, turnover: float) -> None:
        self.store.facts.update(
            matrix=asdict(stats), alpha=stats.alpha, turnover=turnover
        )


def _merge_with_streamed(counts: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Build cells from historical ``counts``. Streamed cells in ``stored`` take precedence."""
    history = counts.withColumnRenamed("play_count", "history_count")
    feed_cols = {
        "play_count": "double",
        "update_id": "bigint",
        "played_at": "timestamp_ntz",
    }
    if stored is None:
        merged = history.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in feed_cols.items()}
        )
    else:
        merged = history.join(
            stored.where("is_streamed").select(*PAIR_KEY, *feed_cols), PAIR_KEY, "full"
        )
    return merged.selectExpr(
        *PAIR_KEY,
        "coalesce(play_count, history_count) AS play_count",
        "update_id",
        "played_at",
        "play_count IS NOT NULL AS is_streamed",
        "history_count",
        "double(NULL) AS replaced_count",
    )
