"""Join-based matrix layout for catalogues of any size, with cells partitioned into user blocks.

Each pass shuffles a song's vector once per block that references it, rather than once per cell.
Most users fit in a single block and are solved there. The few heavy users that would skew a block
are spread across blocks by song and, like the songs, are solved from partial sums.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    find_id_positions,
    to_array,
    to_batch,
    to_matrix,
)
from tastegrid.kernels.equations import PARTIAL_SCHEMA, build_partials
from tastegrid.kernels.ridge import ImplicitLoss, Loss, solve_rows
from tastegrid.kernels.sparse import SparseRows, group_cells
from tastegrid.operators.factors import (
    OPPOSITE_SIDE,
    fill_missing,
    gram_matrix,
    filter_by_ids,
    union_sides,
)
from tastegrid.operators.least_squares import SOLVED_SCHEMA, solve_partials
from tastegrid.operators.lookups import look_up
from tastegrid.operators.matrix.base import (
    NUM_FIT_SUMS,
    Fit,
    SaveUsers,
    SparseMatrix,
    compute_fit_sums,
)
from tastegrid.operators.matrix.panels import TablePanel
from tastegrid.operators.reduction import FACTOR_SCHEMA, sum_by_id
from tastegrid.runtime.limits import Limits, is_plain_scan, pieces
from tastegrid.runtime.scratch import materialize, materialize_result, scratch_scope

# Approximate block size in tiles of vectors, assuming every cell references a different song.
_TILES_PER_BLOCK = 8


class _Block(NamedTuple):
    """One side's ``ids`` in a block, their cells, and the opposite side's vectors by position."""

    ids: np.ndarray
    rows: SparseRows
    fixed: np.ndarray


@dataclass(frozen=True, kw_only=True)
class JoinedMatrix(SparseMatrix):
    """A block-partitioned sparse matrix that only collects or broadcasts rank-sized arrays.

    ``stored`` holds each cell with its ``block``, which is negative for heavy users. ``routes``
    holds the distinct ``id, block`` pairs for each side.
    """

    stored: DataFrame
    routes: dict[str, DataFrame]
    has_heavy_users: bool

    @classmethod
    def build(cls, cells: DataFrame, users: DataFrame, songs: DataFrame) -> Self:
        stored = materialize_result(
            cells.sparkSession, partial(_assign_blocks, cells, users)
        )
        pairs = {
            side: stored.selectExpr(f"{side}_id AS id", "block")
            for side in OPPOSITE_SIDE
        }
        return cls(
            stored=stored,
            routes={side: materialize(df.distinct()) for side, df in pairs.items()},
            has_heavy_users=not stored.where("block < 0").isEmpty(),
            users=users,
            songs=songs,
        )

    def panel(self, factors: DataFrame, width: int) -> TablePanel:
        filled = fill_missing(factors.select("id", "factors"), self.songs, width)
        return TablePanel(filled, width).settled()

    def times(self, songs: TablePanel) -> DataFrame:
        products = self._multiply("user", songs.rows, songs.width)
        return fill_missing(products, self.users, songs.width)

    def transposed_times(self, users: DataFrame, width: int) -> TablePanel:
        return self.panel(self._multiply("song", users, width), width)

    def there_and_back(self, songs: TablePanel) -> TablePanel:
        return self.transposed_times(
            self._multiply("user", songs.rows, songs.width), songs.width
        )

    def solve_users(self, songs: TablePanel, loss: Loss) -> DataFrame:
        return fill_missing(self._best_users(songs, loss), self.users, songs.width)

    def solve_songs(self, users: DataFrame, loss: Loss, rank: int) -> TablePanel:
        gram = gram_matrix(filter_by_ids(users, self.users), rank)
        return self.panel(self._solve_in_parts("song", users, loss, gram), rank)

    def measure(
        self, songs: TablePanel, loss: ImplicitLoss, users: DataFrame | None = None
    ) -> Fit:
        if users is None:
            return self.measure_and_advance(songs, loss, is_last=True)[0]
        user_gram = gram_matrix(filter_by_ids(users, self.users), songs.width)
        return self._fit(users, user_gram, songs, loss)

    def advance(self, songs: TablePanel, loss: Loss) -> TablePanel:
        with scratch_scope(self.spark) as retain:
            users = materialize(self._best_users(songs, loss))
            solved = self._solve_in_parts(
                "song", users, loss, gram_matrix(users, songs.width)
            )
            return retain(self.panel, solved, songs.width)

    def measure_and_advance(
        self,
        songs: TablePanel,
        loss: ImplicitLoss,
        save: SaveUsers | None = None,
        is_last: bool = False,
    ) -> tuple[Fit, TablePanel]:
        with scratch_scope(self.spark) as retain:
            users = materialize(self._best_users(songs, loss).drop("cells"))
            if save:
                save(fill_missing(users, self.users, songs.width))
            user_gram = gram_matrix(users, songs.width)
            fit = self._fit(users, user_gram, songs, loss)
            if is_last:
                return fit, songs
            solved = self._solve_in_parts("song", users, loss, user_gram)
            return fit, retain(self.panel, solved, songs.width)

    def _stored_cells(self) -> DataFrame:
        return self.stored.drop("block")

    def _multiply(self, side: str, fixed: DataFrame, width: int) -> DataFrame:
        def multiply_block(block: _Block) -> pa.RecordBatch:
            return to_batch(id=block.ids, factors=block.rows.times(block.fixed))

        return sum_by_id(
            self._map_blocks(side, fixed, width, multiply_block, FACTOR_SCHEMA), width
        )

    def _best_users(self, songs: TablePanel, loss: Loss) -> DataFrame:
        gram = songs.gram()

        def solve_block(block: _Block) -> pa.RecordBatch:
            solved = solve_rows(block.rows, block.fixed, loss, gram)
            return to_batch(id=block.ids, cells=block.rows.lengths, factors=solved)

        light_users = self._map_blocks(
            "user", songs.rows, len(gram), solve_block, SOLVED_SCHEMA, "block >= 0"
        )
        if not self.has_heavy_users:
            return light_users
        return light_users.union(
            self._solve_in_parts("user", songs.rows, loss, gram, "block < 0")
        )

    def _solve_in_parts(
        self,
        side: str,
        fixed: DataFrame,
        loss: Loss,
        gram: np.ndarray,
        block_filter: str = "true",
    ) -> DataFrame:
        def compute_partials(block: _Block) -> pa.RecordBatch:
            return build_partials(*block, loss)

        partials = self._map_blocks(
            side, fixed, len(gram), compute_partials, PARTIAL_SCHEMA, block_filter
        )
        return solve_partials(partials, loss, gram)

    def _map_blocks(
        self,
        side: str,
        fixed: DataFrame,
        width: int,
        kernel: Callable[[_Block], pa.RecordBatch],
        schema: str,
        block_filter: str = "true",
    ) -> DataFrame:
        """Apply ``kernel`` to each block matching ``block_filter``, with its ``fixed`` vectors."""
        opposite = OPPOSITE_SIDE[side]

        def apply_kernel(batches: Batches) -> Batches:
            rows = pa.Table.from_batches(batches)
            cells = rows.filter(rows["own"].is_valid())
            vectors = rows.filter(rows["own"].is_null())
            positions = find_id_positions(
                to_array(vectors["id"]), to_array(cells["id"])
            )
            grouped = group_cells(
                to_array(cells["own"]), positions, to_array(cells["value"])
            )
            yield kernel(_Block(*grouped, to_matrix(vectors["factors"], width)))

        training = self._valued(self.stored).where("NOT is_held_out")
        cells = training.selectExpr(
            "block", f"{opposite}_id AS id", f"{side}_id AS own", "value"
        )
        combined = cells.unionByName(
            self._routed(opposite, fixed), allowMissingColumns=True
        )
        return (
            combined.where(block_filter)
            .groupBy("block")
            .applyInArrow(apply_kernel, schema)
        )

    def _routed(self, side: str, factors: DataFrame) -> DataFrame:
        """Return ``id, block, factors``: each vector (null if missing) once per block using it."""
        return self.routes[side].join(factors.select("id", "factors"), "id", "left")

    def _fit(
        self, users: DataFrame, user_gram: np.ndarray, songs: TablePanel, loss: Loss
    ) -> Fit:
        width = songs.width

        def compute_block_sums(batches: Batches) -> Batches:
            rows = pa.Table.from_batches(batches)
            cells, x, y = (
                rows.filter(pc.field("side") == side) for side in ("", *OPPOSITE_SIDE)
            )
            user_indices = find_id_positions(
                to_array(x["id"]), to_array(cells["user_id"])
            )
            song_indices = find_id_positions(
                to_array(y["id"]), to_array(cells["song_id"])
            )
            _, ordered = group_cells(
                user_indices, song_indices, np.arange(cells.num_rows)
            )
            by_user = ordered._replace(values=to_array(cells["value"])[ordered.values])
            is_held_out = to_array(cells["is_held_out"])[ordered.values]
            vectors = (to_matrix(side["factors"], width) for side in (x, y))
            sums = compute_fit_sums(
                by_user.where(~is_held_out), by_user.where(is_held_out), *vectors
            )
            yield to_batch(part=np.arange(len(sums)), sum=sums)

        rows = self._valued(self.stored).withColumn("side", F.lit(""))
        vectors = union_sides(
            self._routed("user", users), self._routed("song", songs.rows)
        )
        blocks = rows.unionByName(vectors, allowMissingColumns=True).groupBy("block")
        totals_df = (
            blocks.applyInArrow(compute_block_sums, "part bigint, sum double")
            .groupBy("part")
            .sum("sum")
        )
        totals = dict(totals_df.collect())
        sums = [totals.get(part, 0.0) for part in range(NUM_FIT_SUMS)]
        return Fit.from_sums(sums, user_gram, songs.gram(), loss.reg)


def _assign_blocks(cells: DataFrame, users: DataFrame) -> DataFrame:
    """Filter cells to known users and add ``block``, hashing by user, or by song for heavy users."""
    cells = cells if is_plain_scan(cells) else materialize(cells)
    limits = Limits.of(cells.sparkSession)
    num_cells = cells.count()
    num_blocks = max(
        limits.cores, pieces(num_cells, _TILES_PER_BLOCK * limits.tile_rows)
    )
    is_heavy = (F.count("*") > pieces(num_cells, 4 * num_blocks)).alias("is_heavy")
    flagged_users = cells.groupBy("user_id").agg(is_heavy)
    known_users = flagged_users.join(users.toDF("user_id"), "user_id", "left_semi")
    user_block = F.pmod(F.xxhash64("user_id"), F.lit(num_blocks))
    heavy_user_block = -1 - F.pmod(F.xxhash64("song_id"), F.lit(num_blocks))
    block = (
        F.when(F.col("is_heavy"), heavy_user_block).otherwise(user_block).alias("block")
    )
    return look_up(cells, materialize(known_users), "user_id").select(
        *cells.columns, block
    )
