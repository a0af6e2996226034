"""Initialize, fill and aggregate factor tables, and use them to score pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.draws import DEFAULT_SEED, normal_vector, uniform_vector
from tastegrid.functions.vectors import dot, is_nonzero, zeros
from tastegrid.kernels.batches import Batches, to_array, to_batch, to_matrix, rebatch
from tastegrid.kernels.centres import unit_rows
from tastegrid.kernels.sparse import SparseRows, group_cells
from tastegrid.operators.lookups import look_up, join_side_lookups
from tastegrid.operators.reduction import FACTOR_SCHEMA, reduce_batches, sum_by_id

OPPOSITE_SIDE = {"user": "song", "song": "user"}


def normal_factors(
    ids: DataFrame, side: str, rank: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reproducible standard normal vectors for a single-column DataFrame of ids."""
    vector = normal_vector(rank, seed, F.lit(side), F.col("id"))
    return ids.toDF("id").withColumn("factors", vector)


def uniform_factors(
    ids: DataFrame, side: str, rank: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reproducible uniform [0, 1) vectors for a single-column DataFrame of ids."""
    vector = uniform_vector(rank, seed, F.lit(side), F.col("id"))
    return ids.toDF("id").withColumn("factors", vector)


def filter_by_ids(factors: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose id appears in the single-column DataFrame ``ids``."""
    return factors.join(ids.toDF("id"), "id", "left_semi")


def fill_missing(factors: DataFrame, ids: DataFrame, rank: int) -> DataFrame:
    """Return one row for each of ``ids``, zero-filling those missing from ``factors``."""
    joined = ids.toDF("id").join(factors, "id", "left").fillna(0)
    return joined.withColumn("factors", F.coalesce("factors", zeros(rank)))


def filter_nonzero_factors(factors: DataFrame) -> DataFrame:
    """Keep the rows with a non-zero factor vector."""
    return factors.where(is_nonzero("factors"))


def directions(factors: DataFrame, rank: int) -> DataFrame:
    """Drop zero vectors and L2-normalize the rest, so dot products are cosine similarities."""
    return map_factors(filter_nonzero_factors(factors), unit_rows, rank)


def union_sides(users: DataFrame, songs: DataFrame) -> DataFrame:
    """Union two DataFrames with matching columns, prepending a ``side`` of "user" or "song"."""
    return users.select(F.lit("user").alias("side"), "*").union(
        songs.select(F.lit("song"), "*")
    )


def map_factors(
    factors: DataFrame, transform: Callable[[np.ndarray], np.ndarray], rank: int
) -> DataFrame:
    """Apply a row-wise ``transform`` to the factor vectors, passing each batch as a matrix."""

    def transform_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            yield to_batch(
                id=batch["id"], factors=transform(to_matrix(batch["factors"], rank))
            )

    return factors.mapInArrow(transform_batches, FACTOR_SCHEMA)


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the rank-by-rank Gram matrix: the sum of each vector's outer product with itself."""

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["factors"], rank)
        return vectors.T @ vectors

    return reduce_batches(
        factors.select("factors"), np.zeros((rank, rank)), sum_outer_products
    )


def attach_factors(cells: DataFrame, fixed_factors: DataFrame, side: str) -> DataFrame:
    """Left-join cells to the opposite side's factors.

    Returns ``id, value, factors``, where ``id`` is the cell's id on ``side``.
    """
    join_key = f"{OPPOSITE_SIDE[side]}_id"
    joined = look_up(
        cells,
        fixed_factors.select(F.col("id").alias(join_key), "factors"),
        join_key,
        "left",
    )
    return joined.select(F.col(f"{side}_id").alias("id"), "value", "factors")


def group_batch_by_id(
    batch: pa.RecordBatch, rank: int
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Split an ``attach_factors`` batch into distinct ids, cells per id and per-cell vectors."""
    positions = np.arange(batch.num_rows)
    ids, rows = group_cells(to_array(batch["id"]), positions, to_array(batch["value"]))
    return ids, rows, to_matrix(batch["factors"], rank)


def multiply_factors(
    cells: DataFrame, fixed_factors: DataFrame, side: str, rank: int
) -> DataFrame:
    """Sum ``value`` times the opposite side's vector for each id on ``side`` that has cells."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            ids, rows, vectors = group_batch_by_id(batch, rank)
            yield to_batch(id=ids, factors=rows.times(vectors))

    joined = attach_factors(cells, fixed_factors, side)
    return sum_by_id(joined.mapInArrow(compute_partial_sums, FACTOR_SCHEMA), rank)


def with_scores(
    pairs: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    rank: int,
    repeats: bool = False,
) -> DataFrame:
    """Add ``score`` (the pair's dot product, or 0 if a vector is missing) and ``has_vectors``.

    Set ``repeats`` if a pair can have an unbounded number of duplicates. Listeners are joined
    first, so with a small catalogue the pairs are never shuffled with vectors attached.
    """
    user_factors = users.selectExpr("id AS user_id", "factors AS _x")
    song_factors = songs.selectExpr("id AS song_id", "factors AS _y")
    return join_side_lookups(pairs, user_factors, song_factors, "left", repeats).select(
        *pairs.columns,
        dot("_x", "_y", rank).alias("score"),
        (F.col("_x").isNotNull() & F.col("_y").isNotNull()).alias("has_vectors"),
    )
