"""Score query vectors against a catalogue of vectors without materializing a cross join.

Each task computes pair scores as a matrix product and reduces them immediately. A catalogue within
the broadcast limit is broadcast. A larger one is split into blocks, and each catalogue block is
paired with each query block to form a tile of bounded size.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    find_id_positions,
    to_array,
    to_matrix,
    rebatch,
)
from tastegrid.kernels.sparse import SparseRows
from tastegrid.operators.lookups import look_up
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize

# A shuffled tile is already fully in memory, so its queries are scored in fewer, larger batches.
_TILE_SPAN = 8


class Tile(NamedTuple):
    """A query batch and a catalogue block, both non-empty. Catalogue rows are sorted by id."""

    batch: pa.RecordBatch
    ids: np.ndarray
    vectors: np.ndarray
    others: pa.Table
    other_ids: np.ndarray
    other_vectors: np.ndarray

    @property
    def excluded(self) -> SparseRows:
        """Positions of the catalogue rows to exclude from each query's matches."""
        if "excluded" not in self.batch.schema.names:
            return SparseRows.empty(len(self.ids))
        exclusions = SparseRows.from_lists(self.batch["excluded"])
        exclusions = exclusions.where(np.isin(exclusions.columns, self.other_ids))
        return exclusions._replace(
            columns=find_id_positions(self.other_ids, exclusions.columns)
        )


Kernel = Callable[[Tile], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Catalogue:
    """A factor table of candidates to score queries against."""

    rows: DataFrame
    rank: int

    @cached_property
    def size(self) -> int:
        return self.rows.count()

    @cached_property
    def limits(self) -> Limits:
        return Limits.of(self.rows.sparkSession)

    @property
    def is_small(self) -> bool:
        return self.size <= self.limits.broadcast_rows(self.rank)

    @property
    def blocks(self) -> int:
        """Number of catalogue blocks, which is also the number of tiles per query."""
        return 1 if self.is_small else pieces(self.size, self.limits.tile_rows)

    def scan(
        self,
        queries: DataFrame,
        kernel: Kernel,
        schema: str,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to tiles that cover every (query, catalogue row) pair exactly once.

        ``queries`` is a factor table and may have extra columns. ``excluded`` holds distinct
        (query id, catalogue id) pairs. Alternatively, ``queries`` may supply short exclusion lists
        in an ``excluded`` column.
        """
        if self.is_small:
            return self._scan_broadcast(queries, kernel, schema, excluded)
        queries = materialize(queries)
        num_query_blocks = pieces(queries.count(), self.limits.tile_rows)
        replicated = queries.withColumn("block", explode_blocks(F.lit(self.blocks)))
        if excluded is not None:
            exclusion_lists = self._exclusion_lists(excluded)
            replicated = replicated.join(
                exclusion_lists.hint("merge"), ["id", "block"], "left"
            )
        candidates = self.rows.select(
            "id",
            "factors",
            assign_block("id", F.lit(self.blocks)).alias("block"),
            explode_blocks(F.lit(num_query_blocks)).alias("query_block"),
        )
        replicated = replicated.withColumn(
            "query_block", assign_block("id", F.lit(num_query_blocks))
        )
        keys = ["query_block", "block"]
        num_tiles = num_query_blocks * self.blocks
        return scan_tiles(
            replicated, candidates, keys, num_tiles, self.rank, kernel, schema
        )

    def _scan_broadcast(
        self,
        queries: DataFrame,
        kernel: Kernel,
        schema: str,
        excluded: DataFrame | None,
    ) -> DataFrame:
        rank = self.rank
        catalogue = self.rows.select("id", "factors").toArrow().sort_by("id")
        catalogue_bc = queries.sparkSession.sparkContext.broadcast(catalogue)

        def scan_batches(batches: Batches) -> Batches:
            return _apply_kernel(kernel, rebatch(batches), rank, catalogue_bc.value)

        if excluded is not None:
            exclusion_lists = self._exclusion_lists(excluded)
            queries = queries.join(
                exclusion_lists.drop("block").hint("merge"), "id", "left"
            )
        return queries.mapInArrow(scan_batches, schema)

    def _exclusion_lists(self, excluded: DataFrame) -> DataFrame:
        """Collect excluded ids per query and block. Each list is bounded by the block size."""
        ids = self.rows.select(F.col("id").alias("other_id"))
        pairs = look_up(
            excluded.toDF("id", "other_id"), ids, "other_id", "left_semi", self.size
        )
        pairs = pairs.withColumn("block", assign_block("other_id", F.lit(self.blocks)))
        # Map-side aggregation into lists does not reduce shuffle size, so shuffle the raw pairs.
        partitioned = (
            pairs.repartition("id")
            if self.is_small
            else pairs.repartition("id", "block")
        )
        return partitioned.groupBy("id", "block").agg(
            F.collect_list("other_id").alias("excluded")
        )


def scan_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    num_tiles: int,
    rank: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Group queries and candidates by ``keys`` and apply ``kernel`` to each group.

    ``num_tiles`` is the approximate number of groups. The caller must bound the group size by using
    ``assign_block`` on one side and ``explode_blocks`` on the other.
    """

    def scan_group(batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches)
        candidate_table = table.filter(pc.invert(table["is_query"])).sort_by("id")
        query_batches = rebatch(
            table.filter(table["is_query"]).to_batches(), _TILE_SPAN
        )
        yield from _apply_kernel(kernel, query_batches, rank, candidate_table)

    # Over-partition so that tiles rarely hash to the same task. Empty tasks are cheap.
    num_tasks = Limits.of(queries.sparkSession).tile_tasks(8 * num_tiles)
    return (
        queries.withColumn("is_query", F.lit(True))
        .unionByName(
            candidates.withColumn("is_query", F.lit(False)), allowMissingColumns=True
        )
        .repartition(num_tasks, *keys)
        .groupBy(keys)
        .applyInArrow(scan_group, schema)
    )


def assign_block(id_column: str, num_blocks: Column) -> Column:
    """Hash an id into one of ``num_blocks`` blocks of roughly equal size."""
    return F.pmod(F.xxhash64(id_column), num_blocks).cast("int")


def explode_blocks(num_blocks: Column) -> Column:
    """Replicate a row for each block index from 0 to ``num_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), (num_blocks - 1).cast("int")))


def _apply_kernel(
    kernel: Kernel, batches: Iterable[pa.RecordBatch], rank: int, candidates: pa.Table
) -> Batches:
    catalogue = (
        candidates,
        to_array(candidates["id"]),
        to_matrix(candidates["factors"], rank),
    )
    for batch in batches:
        if candidates.num_rows:
            queries = batch, to_array(batch["id"]), to_matrix(batch["factors"], rank)
            yield from kernel(Tile(*queries, *catalogue))
