"""Matrix layout with one row per user, for catalogues that fit the broadcast limit.

Each row lists a user's songs and values, so its length is bounded by the catalogue size. A pass
broadcasts the song vectors, and each task computes its users' vectors and aggregates them map-side
into per-song sums. Only those sums are shuffled, never the cells or user vectors.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    flatten_lists,
    find_id_positions,
    to_array,
    to_batch,
    to_matrix,
    rebatch,
)
from tastegrid.kernels.equations import (
    PARTIAL_SCHEMA,
    Combiner,
    merge,
    partials_from_sums,
)
from tastegrid.kernels.ridge import ImplicitLoss, Loss, solve_rows
from tastegrid.kernels.sparse import SparseRows
from tastegrid.operators.factors import filter_by_ids
from tastegrid.operators.least_squares import SOLVED_SCHEMA
from tastegrid.operators.matrix.base import (
    NUM_FIT_SUMS,
    Fit,
    SaveUsers,
    SparseMatrix,
    compute_fit_sums,
)
from tastegrid.operators.matrix.panels import SmallPanel
from tastegrid.operators.reduction import FACTOR_SCHEMA, reduce_batches, sum_by_id
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize
from tastegrid.runtime.threads import run_concurrently

_MIN_SONGS_PER_REDUCER = 8


class _PassOutputs(NamedTuple):
    """Flags for the outputs a pass computes in addition to the user Gram matrix."""

    fit: bool = False
    songs: bool = True
    users: bool = False


@dataclass(frozen=True, kw_only=True)
class HistoryMatrix(SparseMatrix):
    """A sparse matrix stored as one play history per user.

    ``histories`` has columns ``id, songs, values, folds``; ``song_ids`` is the sorted catalogue.
    ``tasks`` is the maximum number of tasks per pass. ``prepared`` holds a user factor table and
    its materialized join with the histories.
    """

    histories: DataFrame
    song_ids: np.ndarray
    tasks: int
    prepared: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def build(
        cls, cells: DataFrame, users: DataFrame, songs: DataFrame, tasks: int
    ) -> Self:
        # Union in a marker row with a null cell for each of ``users``. This keeps users who have no
        # cells and filters out unknown users without a join.
        entries = cells.select("user_id", F.struct("song_id", "value", "fold")).toDF(
            "id", "cell"
        )
        histories = (
            entries.unionByName(users, allowMissingColumns=True)
            .repartition(tasks, "id")
            .groupBy("id")
            .agg(F.collect_list("cell").alias("cells"), F.count("*").alias("rows"))
            .where(F.col("rows") > F.size("cells"))
            .select("id", "cells.song_id", "cells.value", "cells.fold")
            .toDF("id", "songs", "values", "folds")
        )
        materialized, catalogue = run_concurrently(
            cells.sparkSession, [partial(materialize, histories), songs.toArrow]
        )
        song_ids = np.sort(to_array(catalogue["id"]))
        return cls(
            histories=materialized,
            song_ids=song_ids,
            tasks=tasks,
            users=users,
            songs=songs,
        )

    def prepared_for(self, users: DataFrame) -> Self:
        return replace(self, prepared=(users, materialize(self._beside(users))))

    def panel(self, factors: DataFrame, width: int) -> SmallPanel:
        return self._collect(
            filter_by_ids(factors.select("id", "factors"), self.songs), width
        )

    def played_songs(self) -> DataFrame:
        return self.histories.select(F.explode("songs").alias("song_id")).distinct()

    def as_queries(self, users: DataFrame) -> tuple[DataFrame, None]:
        exclusions = self.histories.where(F.size("songs") > 0).selectExpr(
            "id", "songs AS excluded"
        )
        return users.join(exclusions.hint("merge"), "id"), None

    def times(self, songs: SmallPanel) -> DataFrame:
        df, reader = self._scan(songs=songs)

        def multiply(batches: Batches) -> Batches:
            for block in reader.blocks(batches):
                yield to_batch(id=block.ids, factors=block.users)

        return df.mapInArrow(multiply, FACTOR_SCHEMA)

    def transposed_times(self, users: DataFrame, width: int) -> SmallPanel:
        return self._sum_per_song(*self._scan(users=users, width=width))

    def there_and_back(self, songs: SmallPanel) -> SmallPanel:
        return self._sum_per_song(*self._scan(songs=songs))

    def solve_users(self, songs: SmallPanel, loss: Loss) -> DataFrame:
        df, reader = self._scan(songs=songs, loss=loss)

        def solve(batches: Batches) -> Batches:
            for block in reader.blocks(batches):
                yield to_batch(
                    id=block.ids, cells=block.train.lengths, factors=block.users
                )

        return df.mapInArrow(solve, SOLVED_SCHEMA)

    def solve_songs(self, users: DataFrame, loss: Loss, rank: int) -> SmallPanel:
        return self._solve_per_song(*self._scan(users=users, loss=loss, width=rank))[1]

    def measure(
        self, songs: SmallPanel, loss: ImplicitLoss, users: DataFrame | None = None
    ) -> Fit:
        df, reader = self._scan(songs=songs, users=users, loss=loss)

        def compute_totals(batch: pa.RecordBatch) -> np.ndarray:
            return reader.block(batch).totals(measured=True)

        with closing(reader):
            return _fit(
                reduce_batches(df, _zero_totals(reader.width), compute_totals),
                songs,
                loss,
            )

    def advance(self, songs: SmallPanel, loss: Loss) -> SmallPanel:
        return self._solve_per_song(*self._scan(songs=songs, loss=loss))[1]

    def measure_and_advance(
        self,
        songs: SmallPanel,
        loss: ImplicitLoss,
        save: SaveUsers | None = None,
        is_last: bool = False,
    ) -> tuple[Fit, SmallPanel]:
        outputs = _PassOutputs(fit=True, songs=not is_last, users=save is not None)
        totals, new_songs = self._solve_per_song(
            *self._scan(songs=songs, loss=loss), outputs, save
        )
        return _fit(totals, songs, loss), songs if is_last else new_songs

    def _stored_cells(self) -> DataFrame:
        cells = self.histories.select(
            "id", F.inline(F.arrays_zip("songs", "values", "folds"))
        )
        return cells.toDF("user_id", "song_id", "value", "fold")

    def _beside(self, users: DataFrame) -> DataFrame:
        if self.prepared and self.prepared[0] is users:
            return self.prepared[1]
        return self.histories.join(
            users.select("id", "factors").hint("merge"), "id", "left"
        )

    def _scan(
        self,
        songs: SmallPanel | None = None,
        users: DataFrame | None = None,
        loss: Loss | None = None,
        width: int = 0,
    ) -> tuple[DataFrame, "_Reader"]:
        """Return the input DataFrame for a pass and the reader that converts its rows to blocks."""
        df = self.histories if users is None else self._beside(users)
        df = df.drop("folds") if self.held_out is None else df
        vectors = (
            np.zeros((len(self.song_ids), width)) if songs is None else songs.values
        )
        catalogue_broadcast = df.sparkSession.sparkContext.broadcast(
            (self.song_ids, vectors)
        )
        reader = _Reader(
            catalogue_broadcast, vectors.shape[1], self.scale, self.held_out, loss
        )
        return df.coalesce(self.tasks), reader

    def _sum_per_song(self, df: DataFrame, reader: "_Reader") -> SmallPanel:
        partial_sums = df.mapInArrow(partial(_add_per_song, reader), FACTOR_SCHEMA)
        sums = sum_by_id(partial_sums, reader.width)
        with closing(reader):
            return self._collect(sums, reader.width)

    def _solve_per_song(
        self,
        df: DataFrame,
        reader: "_Reader",
        wanted: _PassOutputs = _PassOutputs(),
        save: SaveUsers | None = None,
    ) -> tuple[np.ndarray, SmallPanel]:
        """Compute the pass totals and solve for the song factors in a single job.

        Songs are keyed by catalogue position. Every reducer also needs the user Gram matrix, so
        each task sends its totals to every reducer under a negative key, which sorts first. With
        ``save``, the partials are cached until both the callback and the reducers have read them.
        """
        rank = reader.width
        cores = Limits.of(df.sparkSession).cores
        reducers = min(
            cores, self.tasks, pieces(len(self.song_ids), _MIN_SONGS_PER_REDUCER)
        )
        partials_df = df.mapInArrow(
            partial(_compute_partials, reader, reducers, wanted), PARTIAL_SCHEMA
        )
        try:
            if save:
                save(
                    partials_df.cache()
                    .where("cells IS NULL")
                    .selectExpr("id", "sums AS factors")
                )
            rows = (
                partials_df.where("cells IS NOT NULL")
                .repartitionById(reducers, F.pmod("id", F.lit(reducers)).cast("int"))
                .sortWithinPartitions("id")
                .mapInArrow(partial(_solve_partials, rank, reader.loss), FACTOR_SCHEMA)
                .toArrow()
            )
        finally:
            partials_df.unpersist()
            reader.close()
        positions = to_array(rows["id"])
        is_song = positions >= 0
        vectors = np.zeros((len(self.song_ids), rank))
        vectors[positions[is_song]] = to_matrix(rows["factors"].filter(is_song), rank)
        # All reducers report the same totals; there are none if the matrix has no rows.
        totals = to_matrix(
            rows["factors"].filter(~is_song)[:1], NUM_FIT_SUMS + rank**2
        ).sum(axis=0)
        return totals, self._panel_of(vectors)

    def _collect(self, factors: DataFrame, width: int) -> SmallPanel:
        """Collect at most one row per song to the driver; the catalogue size is already checked."""
        rows = factors.toArrow()
        vectors = np.zeros((len(self.song_ids), width))
        positions = find_id_positions(self.song_ids, to_array(rows["id"]))
        vectors[positions] = to_matrix(rows["factors"], width)
        return self._panel_of(vectors)

    def _panel_of(self, vectors: np.ndarray) -> SmallPanel:
        return SmallPanel(self.histories.sparkSession, self.song_ids, vectors)


class _Block(NamedTuple):
    """A batch of users with their cells and vectors, plus all song ids and vectors."""

    ids: pa.Array
    train: SparseRows
    held_out: SparseRows
    users: np.ndarray
    song_ids: np.ndarray
    songs: np.ndarray

    def totals(self, measured: bool) -> np.ndarray:
        """Return the ``Fit`` sums (zeros unless ``measured``), then the flat user Gram matrix."""
        sums = np.zeros(NUM_FIT_SUMS)
        if measured:
            sums = compute_fit_sums(self.train, self.held_out, self.users, self.songs)
        return np.concatenate([sums, (self.users.T @ self.users).ravel()])


class _Reader(NamedTuple):
    """Converts history rows to blocks inside a task.

    User vectors are read from the ``factors`` column if present. Otherwise they are solved for if
    ``loss`` is set, or computed as the product of the cells and the song vectors.
    """

    catalogue: Broadcast
    width: int
    scale: float
    held_out: int | None
    loss: Loss | None

    def close(self) -> None:
        """Destroy the broadcast song vectors. Call only after the pass has run."""
        self.catalogue.destroy()

    def blocks(self, batches: Batches) -> Iterator[_Block]:
        return map(self.block, rebatch(batches))

    def block(self, batch: pa.RecordBatch) -> _Block:
        song_ids, songs = self.catalogue.value
        cells = SparseRows.from_lists(batch["songs"], batch["values"])
        positions = find_id_positions(song_ids, cells.columns)
        cells = SparseRows(cells.offsets, positions, cells.values * self.scale)
        if self.held_out is None:
            is_held_out = np.zeros(len(cells.values), dtype=bool)
        else:
            is_held_out = flatten_lists(batch["folds"]) == self.held_out
        train = cells.where(~is_held_out)
        if "factors" in batch.schema.names:
            users = to_matrix(batch["factors"], self.width)
        elif self.loss is not None:
            users = solve_rows(train, songs, self.loss)
        else:
            users = train.times(songs)
        return _Block(
            batch["id"], train, cells.where(is_held_out), users, song_ids, songs
        )


def _add_per_song(reader: _Reader, batches: Batches) -> Batches:
    """Yield the value-weighted sum of user vectors for each song played in this partition."""
    song_ids, songs = reader.catalogue.value
    sums = np.zeros(songs.shape)
    is_played = np.zeros(len(songs), dtype=bool)
    for block in reader.blocks(batches):
        positions, by_song = block.train.transposed()
        sums[positions] += by_song.times(block.users)
        is_played[positions] = True
    yield from rebatch([to_batch(id=song_ids[is_played], factors=sums[is_played])])


def _compute_partials(
    reader: _Reader, reducers: int, wanted: _PassOutputs, batches: Batches
) -> Batches:
    """Yield song partials and totals. User vectors are emitted in ``sums`` with null ``cells``."""
    totals = _zero_totals(reader.width)
    combiner = Combiner(reader.width, reader.loss)
    for block in reader.blocks(batches):
        totals += block.totals(wanted.fit)
        if wanted.users:
            null_cells = pa.nulls(len(block.ids), pa.list_(pa.float64()))
            yield to_batch(id=block.ids, sums=block.users, cells=null_cells)
        if wanted.songs:
            yield from combiner.add_cells(*block.train.transposed(), block.users)
    yield from combiner.finish()
    yield partials_from_sums(-1 - np.arange(reducers), np.tile(totals, (reducers, 1)))


def _solve_partials(rank: int, loss: Loss, batches: Batches) -> Batches:
    totals = _zero_totals(rank)

    def iter_song_partials() -> Batches:
        for batch in batches:
            num_totals_rows = np.count_nonzero(to_array(batch["id"]) < 0)
            totals[:] += to_matrix(batch["sums"][:num_totals_rows], len(totals)).sum(
                axis=0
            )
            yield batch.slice(num_totals_rows)

    for equations in merge(iter_song_partials(), rank, loss):
        yield to_batch(
            id=equations.ids,
            factors=equations.solve(loss, _extract_user_gram(totals, rank)),
        )
    yield to_batch(id=np.array([-1]), factors=totals[None])


def _zero_totals(rank: int) -> np.ndarray:
    return np.zeros(NUM_FIT_SUMS + rank**2)


def _extract_user_gram(totals: np.ndarray, rank: int) -> np.ndarray:
    return totals[NUM_FIT_SUMS:].reshape(rank, rank)


def _fit(totals: np.ndarray, songs: SmallPanel, loss: Loss) -> Fit:
    user_gram = _extract_user_gram(totals, songs.values.shape[1])
    return Fit.from_sums(totals[:NUM_FIT_SUMS], user_gram, songs.gram(), loss.reg)
