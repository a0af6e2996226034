"""Approximate nearest neighbour search by collision counting in query-centred windows.

Based on query-aware LSH (Huang, Feng, Zhang, Fang and Ng, VLDB 2015). Each random projection of
the vectors is stored as a sorted array. A vector collides with a query in a projection if it falls
in a window around the query's projected value. Widening the windows replaces rehashing at a larger
radius (virtual rehashing), and exact distances are computed only for vectors that reach the
collision threshold.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED
from tastegrid.kernels.batches import to_sorted_vectors
from tastegrid.llm.tables import join_lookup
from tastegrid.runtime.limits import Limits
from tastegrid.runtime.scratch import materialize

# Half-width of the window around the query, as a multiple of the search radius.
_BUCKET_HALF_WIDTH = 1.2
# Relative to the query's magnitude. Covers its exact duplicates despite projection rounding error.
_INITIAL_RADIUS = 1e-12
# Number of queries whose collision counts are held in memory at once.
_QUERY_BATCH_SIZE = 128
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LSHConfig:
    """LSH settings: the number of ``projections`` and the radius ``growth`` factor per round.

    Regardless of the data, a vector exactly at the final radius is verified with probability
    ``recall``, and closer vectors with higher probability.
    """

    projections: int = 128
    growth: float = 1.3
    recall: float = 0.97
    seed: int = DEFAULT_SEED

    @property
    def threshold(self) -> int:
        """Minimum number of collisions before a vector's exact distance is computed."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(_BUCKET_HALF_WIDTH) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            1,
            math.floor(
                self.projections * collision_prob - normal.inv_cdf(self.recall) * stddev
            ),
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``vec_id, embedding`` row per id, in double precision.

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or
    non-finite component. For duplicate ids, keeps the first vector in sort order.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = embeddings.where(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("embedding"))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    lsh_config: LSHConfig = LSHConfig(),
    shard_rows: int = 16_384,
    block_queries: int = 256,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id, embedding`` and are cleaned by ``filter_valid_vectors``; other
    columns are ignored. The score is the exact Euclidean distance, with ties broken by the smaller
    id. A query never matches its own id or vectors of a different dimension. Queries with no
    candidates produce no rows.

    Each candidate is indexed in one shard of about ``shard_rows`` rows, and each block of about
    ``block_queries`` queries searches every shard. Both sides are hash-partitioned by id, so
    duplicate vectors do not cause skew.
    """
    query_df, candidate_df = (_with_width(df) for df in (queries, candidates))
    grid = materialize(
        _count_partitions(candidate_df, shard_rows, "shards").join(
            _count_partitions(query_df, block_queries, "blocks"), "width"
        )
    )
    num_tiles = grid.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 0
    num_tasks = Limits.of(grid.sparkSession).tile_tasks(num_tiles)
    tile_keys = ["width", "shard", "block"]

    def replicate_to_tiles(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        assigned = join_lookup(df, grid, "width").withColumn(
            partition_col, _assign_partition(f"{partition_col}s")
        )
        replicated = assigned.withColumn(
            replica_col, _explode_partitions(f"{replica_col}s")
        ).select(*tile_keys, "id", "factors")
        return replicated.repartition(num_tasks, *tile_keys)

    matches = (
        replicate_to_tiles(query_df, "block", "shard")
        .groupBy(tile_keys)
        .cogroup(replicate_to_tiles(candidate_df, "shard", "block").groupBy(tile_keys))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, lsh_config),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _with_width(embeddings: DataFrame) -> DataFrame:
    vectors = filter_valid_vectors(embeddings).toDF("id", "factors")
    return materialize(vectors.withColumn("width", F.size("factors")))


def _count_partitions(
    vectors: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return vectors.groupBy("width").agg(
        F.ceil(F.count("*") / rows_per_partition).alias(output_col)
    )


def _assign_partition(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(num_partitions_col))


def _explode_partitions(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col) - 1))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, lsh_config: LSHConfig
) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return _MATCH_ARROW_SCHEMA.empty_table()
    width = shard["width"][0].as_py()
    index = CollisionIndex(*to_sorted_vectors(shard, width), lsh_config)
    ids, query_vectors = to_sorted_vectors(block, width)
    matches = [
        (
            np.full(len(search.rows), search.query_id),
            index.ids[search.rows],
            search.distances,
        )
        for start in range(0, len(ids), _QUERY_BATCH_SIZE)
        for search in index.search(
            ids[start : start + _QUERY_BATCH_SIZE],
            query_vectors[start : start + _QUERY_BATCH_SIZE],
            k,
        )
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], _MATCH_ARROW_SCHEMA
    )


class CollisionIndex:
    """Sorted random projections of one shard of vectors. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lsh_config: LSHConfig):
        self.ids = ids
        self.vectors = vectors
        self.hashing = lsh_config
        self.threshold = lsh_config.threshold
        shape = (lsh_config.projections, vectors.shape[1])
        self.directions = np.random.default_rng(lsh_config.seed).standard_normal(shape)
        projected = self._project(vectors)
        self.rows = np.argsort(projected, axis=1)
        self.values = np.take_along_axis(projected, self.rows, axis=1)

    def search(
        self, ids: np.ndarray, query_vectors: np.ndarray, k: int
    ) -> list["Search"]:
        """Widen each query's windows until its top ``k`` verified vectors are within the radius."""
        centres = self._project(query_vectors)
        start_positions = self._positions(centres, "left")
        searches = [
            Search(self, k, *query)
            for query in zip(ids, query_vectors, centres.T, start_positions.T)
        ]
        active = searches
        while active:
            centres = np.column_stack([search.centres for search in active])
            half_widths = np.array(
                [_BUCKET_HALF_WIDTH * search.radius for search in active]
            )
            lows = self._positions(centres - half_widths, "left")
            highs = self._positions(centres + half_widths, "right")
            active = [
                s for s, low, high in zip(active, lows.T, highs.T) if s.widen(low, high)
            ]
        return searches

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.nan_to_num(self.directions @ vectors.T)

    def _positions(self, targets: np.ndarray, side: str) -> np.ndarray:
        return np.array(
            [
                projection.searchsorted(target, side)
                for projection, target in zip(self.values, targets)
            ]
        )


class Search:
    """Search state for one query: window bounds, collision counts and nearest verified ``rows``."""

    def __init__(
        self,
        index: CollisionIndex,
        k: int,
        query_id: int,
        query_vector: np.ndarray,
        centres: np.ndarray,
        positions: np.ndarray,
    ):
        self.index = index
        self.k = k
        self.query_id = query_id
        self.point = query_vector
        self.centres = centres
        self.lows = positions
        self.highs = positions
        self.radius = _INITIAL_RADIUS * np.abs(query_vector).max()
        self.collisions = np.zeros(len(index.ids), np.int32)
        self.unverified = index.ids != query_id
        self.rows = np.empty(0, np.int64)
        self.distances = np.empty(0)

    def widen(self, lows: np.ndarray, highs: np.ndarray) -> bool:
        """Widen the windows and process new collisions. Return whether another round is needed."""
        new_rows = []
        for rows, low, old_low, old_high, high in zip(
            self.index.rows,
            lows.tolist(),
            self.lows.tolist(),
            self.highs.tolist(),
            highs.tolist(),
        ):
            new_rows += rows[low:old_low], rows[old_high:high]
        self.collisions += np.bincount(
            np.concatenate(new_rows), minlength=len(self.collisions)
        )
        self.lows, self.highs = lows, highs
        self._verify(
            np.flatnonzero(self.unverified & (self.collisions >= self.index.threshold))
        )

        kth_distance = self.distances[-1] if len(self.rows) == self.k else math.inf
        if kth_distance <= self.radius or not self.unverified.any():
            return False
        self.radius = min(kth_distance, self._next_radius())
        return True

    def _verify(self, new_rows: np.ndarray) -> None:
        self.unverified[new_rows] = False
        new_distances = np.linalg.norm(
            self.index.vectors[new_rows] - self.point, axis=1
        )
        rows = np.append(self.rows, new_rows)
        distances = np.append(self.distances, new_distances)
        top_k = np.lexsort((rows, distances))[: self.k]
        self.rows, self.distances = rows[top_k], distances[top_k]

    def _next_radius(self) -> float:
        """Return the next search radius, skipping radii that would yield no new candidates."""
        values = self.index.values
        size = len(self.collisions)
        projections = np.arange(len(values))
        gaps_below = np.where(
            self.lows > 0, self.centres - values[projections, self.lows - 1], np.inf
        )
        gaps_above = np.where(
            self.highs < size,
            values[projections, self.highs % size] - self.centres,
            np.inf,
        )
        gaps = np.minimum(gaps_below, gaps_above)[(self.lows > 0) | (self.highs < size)]
        # Collision counts grow at most linearly with the radius; halve the step to allow for noise.
        estimated_growth = self.index.threshold / (
            2 * self.collisions[self.unverified].max() + 8
        )
        return max(
            self.radius * max(self.index.hashing.growth, estimated_growth),
            np.median(gaps),
        )
