"""Exact dot-product search over a catalogue.

Matches have columns ``id, place, other_id, score``. ``place`` is the 1-based rank by descending
score, with ties broken by ascending ``other_id``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    to_batch,
)
from tastegrid.kernels.ranking import Matches, find_top_k_matches, score_blocks
from tastegrid.kernels.sparse import SparseRows
from tastegrid.operators.catalogue import Catalogue, Kernel, Tile, assign_block

MATCH_SCHEMA = "id bigint, place int, other_id bigint, score double"

# Scores within this tolerance count as ties in a percentile rank.
_SCORE_TOLERANCE = 1e-9


def find_top_matches(
    queries: DataFrame, catalogue: Catalogue, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` catalogue rows for each query, skipping the ``excluded`` pairs."""
    matches = catalogue.scan(queries, _make_top_k_kernel(k), MATCH_SCHEMA, excluded)
    return matches if catalogue.blocks == 1 else merge_matches(matches, k)


def find_top_queries(
    queries: DataFrame, catalogue: Catalogue, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` queries, as ``other_id``, for each catalogue ``id`` (reverse search)."""

    def search_tile(tile: Tile) -> Batches:
        order = np.argsort(tile.ids)
        exclusions = tile.excluded.take(order)
        positions, by_column = exclusions.transposed()
        lengths = np.zeros(len(tile.other_ids), dtype=np.int64)
        lengths[positions] = by_column.lengths
        by_column = by_column._replace(offsets=lengths_to_offsets(lengths))
        matches = find_top_k_matches(
            tile.other_vectors, tile.vectors[order], k, by_column
        )
        yield to_match_batch(matches, tile.other_ids, tile.ids[order])

    return merge_matches(
        catalogue.scan(queries, search_tile, MATCH_SCHEMA, excluded), k
    )


def score_all_pairs(
    queries: DataFrame,
    catalogue: Catalogue,
    excluded: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score all non-excluded pairs, returning ``id, other_id, score`` and the ``carry`` columns."""
    carry_ddl = "".join(
        f", {name} {queries.schema[name].dataType.simpleString()}" for name in carry
    )

    def score_tile(tile: Tile) -> Batches:
        exclusions = tile.excluded
        for block, scores in score_blocks(tile.vectors, tile.other_vectors, exclusions):
            is_included = np.ones(scores.shape, dtype=bool)
            block_exclusions = exclusions.take(block)
            is_included[block_exclusions.owners, block_exclusions.columns] = False
            rows, columns = np.nonzero(is_included)
            yield to_batch(
                id=tile.ids[block[rows]],
                other_id=tile.other_ids[columns],
                score=scores[rows, columns],
                **{name: tile.batch[name].take(block[rows]) for name in carry},
            )

    schema = f"id bigint, other_id bigint, score double{carry_ddl}"
    return catalogue.scan(queries, score_tile, schema, excluded)


def compute_percentile_ranks(
    queries: DataFrame, catalogue: Catalogue, excluded: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute percentile ranks of each query's ``targets`` among its candidates, from 0 (top) to 1.

    ``targets`` has ``id, other_id, score, weight`` for pairs that are not excluded. Returns ``id``,
    the target count as ``chosen``, their ``total_weight`` and their weighted ``mean_percentile``.
    """
    # As with exclusions, collect each query's targets per block to bound the array size.
    target_lists = (
        targets.groupBy("id", assign_block("other_id", F.lit(catalogue.blocks)))
        .agg(F.collect_list(F.struct("score", "weight")).alias("picks"))
        .selectExpr("id", "picks.score AS scores", "picks.weight AS weights")
    )
    schema = "id bigint, ahead double, field double"
    rank_sums = (
        catalogue.scan(
            queries.join(target_lists.hint("merge"), "id"),
            _count_ahead,
            schema,
            excluded,
        )
        .groupBy("id")
        .agg(F.sum("ahead").alias("ahead"), F.sum("field").alias("field"))
    )
    totals = targets.groupBy("id").agg(
        F.count("*").alias("chosen"), F.sum("weight").alias("total_weight")
    )
    # Subtract each target's own contribution: 0.5 for tying with itself and 1 as a candidate.
    mean_rank = F.col("ahead") / F.col("total_weight") - 0.5
    num_others = F.rint(F.col("field") / F.col("total_weight")) - 1
    percentile = F.least(
        F.greatest(F.try_divide(mean_rank, num_others), F.lit(0.0)), F.lit(1.0)
    )
    return totals.join(rank_sums, "id").select(
        *totals.columns, percentile.alias("mean_percentile")
    )


def _make_top_k_kernel(k: int) -> Kernel:
    """Build a kernel that finds each query's top ``k`` matches within one tile."""

    def search_tile(tile: Tile) -> Batches:
        matches = find_top_k_matches(tile.vectors, tile.other_vectors, k, tile.excluded)
        yield to_match_batch(matches, tile.ids, tile.other_ids)

    return search_tile


def to_match_batch(
    matches: Matches, ids: np.ndarray, other_ids: np.ndarray
) -> pa.RecordBatch:
    """Map match positions to ids and return a record batch with ``MATCH_SCHEMA``."""
    return to_batch(
        id=ids[matches.rows],
        place=matches.places,
        other_id=other_ids[matches.columns],
        score=matches.scores,
    )


def merge_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-tile matches into the global top ``k`` for each id."""
    return top_k_per_group(matches, "id", [F.desc("score"), "other_id"], k)


def top_k_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def build_self_pairs(factors: DataFrame) -> DataFrame:
    """Build the exclusion pairs that prevent a row from matching itself."""
    return factors.select("id", F.col("id").alias("other_id"))


def _count_ahead(tile: Tile) -> Batches:
    """Compute weighted candidate counts for each query.

    ``ahead`` counts candidates scoring above its targets (ties count as half); ``field`` counts all.
    """
    target_scores = flatten_lists(tile.batch["scores"])
    weights = flatten_lists(tile.batch["weights"])
    offsets = lengths_to_offsets(list_lengths(tile.batch["scores"]))
    exclusions = tile.excluded
    query_rows = SparseRows.summing(offsets).owners
    ranks = np.empty(len(target_scores))
    for block, scores in score_blocks(tile.vectors, tile.other_vectors, exclusions):
        end = offsets[block[-1] + 1]
        for start in range(offsets[block[0]], end, len(block)):
            chunk = slice(start, min(start + len(block), end))
            candidates = scores[query_rows[chunk] - block[0]]
            targets = target_scores[chunk, None]
            doubled_counts = (candidates > targets + _SCORE_TOLERANCE).view(
                np.uint8
            ) + (candidates >= targets - _SCORE_TOLERANCE)
            ranks[chunk] = doubled_counts.sum(axis=1, dtype=np.uint32) / 2
    yield to_batch(
        id=tile.ids,
        ahead=np.add.reduceat(weights * ranks, offsets[:-1]),
        field=np.add.reduceat(weights, offsets[:-1])
        * (len(tile.other_ids) - exclusions.lengths),
    )
