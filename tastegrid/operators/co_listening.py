"""Exact nearest-neighbour songs by cosine similarity between columns of the raw play matrix.

The song-by-song product is computed in tiles. For each listener, a tile receives one list of songs
for its rows and one for its columns, and accumulates their products in a dense array. Song pairs
are not exploded into rows: each listener stripe emits one packed row per strip (a song and column
block), and only the top neighbours are emitted after those partial sums are merged.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    flatten_lists,
    to_array,
    to_batch,
    to_lists,
)
from tastegrid.kernels.ranking import first_places, shortlist_candidates
from tastegrid.kernels.sparse import SparseRows, merge_sums_across_batches, run_starts
from tastegrid.operators.catalogue import assign_block
from tastegrid.operators.lookups import look_up
from tastegrid.operators.matching import top_k_per_group
from tastegrid.operators.numbering import number_rows
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize

_MAX_TILE_HEIGHT = 640
_MAX_TILE_WIDTH = 8_192
_MIN_STRIPE_LISTENERS = 10_000
_PRODUCTS_PER_STEP = 1 << 18
# Compare cosines to nine decimal places so that summation order does not affect tie-breaking.
_PRECISION = 1e9

_SUMS_SCHEMA = (
    "index bigint, other_index bigint, shared_listeners bigint, cosine double"
)
_PACKED_SCHEMA = (
    "strip bigint, slots array<short>, shared array<int>, cosines array<double>"
)


class _TileGrid(NamedTuple):
    """A grid of ``down`` by ``across`` tiles, each covering ``height`` by ``width`` songs.

    Listeners are hashed into ``stripes`` buckets, each with its own copy of the grid. This salting
    keeps a popular song's tile from becoming a straggler task.
    """

    height: int
    width: int
    down: int
    across: int
    stripes: int

    @classmethod
    def covering(cls, songs: int, listeners: int, limits: Limits) -> Self:
        height = min(max(songs, 1), _MAX_TILE_HEIGHT, limits.tile_rows)
        width = min(max(songs, 1), _MAX_TILE_WIDTH, limits.tile_rows)
        num_row_blocks = pieces(songs, height)
        num_column_blocks = pieces(songs, width)
        max_useful_stripes = pieces(listeners, _MIN_STRIPE_LISTENERS)
        target_stripes = min(
            limits.cores // (num_row_blocks * num_column_blocks), max_useful_stripes
        )
        num_stripes = max(pieces(listeners, limits.listeners_per_task), target_stripes)
        return cls(height, width, num_row_blocks, num_column_blocks, num_stripes)

    @property
    def tiles(self) -> int:
        return self.down * self.across * self.stripes

    def tile_number(self) -> Column:
        stripe = assign_block("user_id", F.lit(self.stripes)).cast("bigint")
        return (stripe * self.across + F.col("column_block")) * self.down + F.col(
            "row_block"
        )

    def strips(self, tile_id: int) -> np.ndarray:
        """Return each tile row's strip id, which encodes its song index and column block."""
        column_block, row_block = divmod(tile_id % (self.down * self.across), self.down)
        return (
            row_block * self.height + np.arange(self.height)
        ) * self.across + column_block


def find_co_listened_songs(cells: DataFrame, listeners: int, k: int) -> DataFrame:
    """Find each song's ``k`` nearest neighbours among songs that share a listener with it.

    ``listeners`` is an upper bound on the number of listeners in ``cells``, which is scanned
    several times. Returns ``song_id, place, other_song_id, shared_listeners, cosine``.
    """
    norms = cells.groupBy("song_id").agg(
        F.sqrt(F.sum(F.col("play_count") ** 2)).alias("length")
    )
    song_index = number_rows(norms, ["song_id"], "index")
    num_songs = song_index.count()
    grid = _TileGrid.covering(num_songs, listeners, Limits.of(cells.sparkSession))

    weight = F.coalesce(F.try_divide("play_count", "length"), F.lit(0.0)).alias("share")
    normalized = look_up(cells, song_index, "song_id", size=num_songs).select(
        "user_id", "index", weight
    )
    pair_sums = _compute_pair_sums(_build_tile_lists(normalized, grid), grid, k)

    order_by = [F.rint(F.col("cosine") * _PRECISION).desc(), "other_index"]
    neighbours = materialize(top_k_per_group(pair_sums, "index", order_by, k))
    other_song_index = song_index.selectExpr(
        "song_id AS other_song_id", "index AS other_index"
    )
    with_ids = look_up(neighbours, other_song_index, "other_index", size=num_songs)
    with_ids = look_up(with_ids, song_index, "index", size=num_songs)
    return with_ids.select(
        "song_id", "place", "other_song_id", "shared_listeners", "cosine"
    )


def _build_tile_lists(normalized: DataFrame, grid: _TileGrid) -> DataFrame:
    """Build one row per listener and tile they contribute to, listing their songs on each axis."""

    def collect_axis(
        cells: DataFrame, axis: str, block_size: int, *keys: str
    ) -> DataFrame:
        entry = F.struct(
            (F.col("index") % block_size).cast("int").alias("slot"), "share"
        )
        block = F.expr(f"index DIV {block_size}").alias(f"{axis}_block")
        grouped = cells.groupBy("user_id", block, *keys).agg(
            F.collect_list(entry).alias("list")
        )
        arrays = {
            f"{axis}_slots": F.col("list.slot"),
            f"{axis}_shares": F.col("list.share"),
        }
        return grouped.withColumns(arrays).drop("list")

    if grid.across == 1:
        # Cells per listener are bounded by the tile width, so one shuffle by listener is enough.
        normalized = normalized.repartition("user_id")
        columns = collect_axis(normalized, "column", grid.width)
        joined = collect_axis(normalized, "row", grid.height).join(
            columns.hint("merge"), "user_id"
        )
    else:
        # Add the column block to the join key to spread listeners with many songs across tasks.
        columns = collect_axis(normalized, "column", grid.width)
        user_blocks = columns.groupBy("user_id").agg(
            F.collect_list("column_block").alias("blocks")
        )
        replicated = look_up(normalized, user_blocks, "user_id").withColumn(
            "column_block", F.explode("blocks")
        )
        rows = collect_axis(replicated, "row", grid.height, "column_block")
        joined = rows.join(columns.hint("merge"), ["user_id", "column_block"])
    return joined.withColumn("tile", grid.tile_number()).drop(
        "user_id", "row_block", "column_block"
    )


def _compute_pair_sums(tile_lists: DataFrame, grid: _TileGrid, k: int) -> DataFrame:
    """Compute cosines and shared listener counts for at least each song's top ``k`` neighbours."""

    def select_top_neighbours(
        strips: np.ndarray, cosines: np.ndarray, shared: np.ndarray
    ) -> pa.RecordBatch:
        song_indices, column_blocks = np.divmod(strips, grid.across)
        column_offsets = column_blocks * grid.width
        is_pair = (shared > 0) & (
            (song_indices - column_offsets)[:, None] != np.arange(grid.width)
        )
        scores = np.where(is_pair, np.rint(cosines * _PRECISION), -np.inf)
        candidates = shortlist_candidates(scores, k)
        rows, columns, *_ = first_places(*candidates, scores[candidates], k)
        return to_batch(
            index=song_indices[rows],
            other_index=column_offsets[rows] + columns,
            shared_listeners=shared[rows, columns].astype(np.int64),
            cosine=cosines[rows, columns],
        )

    def merge_stripes(batches: Batches) -> Batches:
        for strips, sums in merge_sums_across_batches(
            _unpack_and_sum_strips(batches, grid)
        ):
            yield select_top_neighbours(strips, *np.hsplit(sums, 2))

    if grid.stripes == 1:
        return _map_tiles(tile_lists, grid, select_top_neighbours, _SUMS_SCHEMA)
    packed = _map_tiles(tile_lists, grid, _packed, _PACKED_SCHEMA)
    by_strip = packed.repartition("strip").sortWithinPartitions("strip")
    return by_strip.mapInArrow(merge_stripes, _SUMS_SCHEMA)


def _map_tiles(
    tile_lists: DataFrame,
    grid: _TileGrid,
    finalize: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def aggregate_tile(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield finalize(
            grid.strips(key[0].as_py()),
            *_compute_tile_sums(batches, grid.height, grid.width),
        )

    num_tasks = Limits.of(tile_lists.sparkSession).tile_tasks(grid.tiles)
    return (
        tile_lists.withColumn("task", (F.col("tile") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("tile", "task")
        .applyInArrow(aggregate_tile, schema)
    )


def _packed(
    strips: np.ndarray, cosines: np.ndarray, shared: np.ndarray
) -> pa.RecordBatch:
    is_pair = shared > 0
    lengths = is_pair.sum(axis=1)
    nonzero_lengths = lengths[lengths > 0]
    return to_batch(
        strip=strips[lengths > 0],
        slots=to_lists(nonzero_lengths, np.nonzero(is_pair)[1].astype(np.int16)),
        shared=to_lists(nonzero_lengths, shared[is_pair].astype(np.int32)),
        cosines=to_lists(nonzero_lengths, cosines[is_pair]),
    )


def _unpack_and_sum_strips(
    batches: Batches, grid: _TileGrid
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum sorted packed rows by strip, in chunks of ``grid.height`` rows.

    Each row of sums holds the cosines followed by the shared listener counts.
    """
    for batch in batches:
        for chunk in (
            batch.slice(i, grid.height) for i in range(0, batch.num_rows, grid.height)
        ):
            strips, strip_indices = np.unique(
                to_array(chunk["strip"]), return_inverse=True
            )
            pairs = SparseRows.from_lists(chunk["slots"], chunk["cosines"])
            flat_indices = strip_indices[pairs.owners] * grid.width + pairs.columns
            partials = pairs.values, flatten_lists(chunk["shared"])
            sums = (
                np.bincount(flat_indices, values, len(strips) * grid.width)
                for values in partials
            )
            yield strips, np.hstack(
                [totals.reshape(len(strips), -1) for totals in sums]
            )


def _compute_tile_sums(
    batches: Batches, height: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    cosines = np.zeros(height * width)
    shared_counts = np.zeros(height * width, dtype=np.int64)
    for batch in batches:
        rows = SparseRows.from_lists(batch["row_slots"], batch["row_shares"])
        columns = SparseRows.from_lists(batch["column_slots"], batch["column_shares"])
        listener_indices = rows.owners
        chunk_ids = np.cumsum(columns.lengths[listener_indices]) // _PRODUCTS_PER_STEP
        for chunk in np.split(np.arange(len(listener_indices)), run_starts(chunk_ids))[
            1:
        ]:
            pairs = columns.take(listener_indices[chunk])
            flat_indices = (
                np.repeat(rows.columns[chunk] * width, pairs.lengths) + pairs.columns
            )
            products = np.repeat(rows.values[chunk], pairs.lengths) * pairs.values
            np.add.at(cosines, flat_indices, products)
            np.add.at(shared_counts, flat_indices, 1)
    return cosines.reshape(height, width), shared_counts.reshape(height, width)
