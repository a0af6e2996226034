"""Distributed suffix array and longest common prefix (LCP) construction by prefix doubling.

Once suffixes are ranked by their first h symbols, the ranks at i and i + h rank them by 2h (Manber
and Myers, SIAM Journal on Computing 1993). Two refinements save shuffles (Dementiev, Kärkkäinen,
Mehnert and Sanders, JEA 2008): each sort performs several doublings, and fully compared suffixes
are excluded from later sorts.

Sorts are range-partitioned on a key that ends with the position, which avoids partition skew even
if a third of all suffixes are equal.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.kernels.batches import Batches, flatten_lists, to_array
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.scratch import materialize, materialize_result

POSITION_COLUMNS = ["sequence", "position"]

# Sentinel rank for positions past the end of a suffix.
_END = -1
# Each sort orders suffixes by ``key`` within groups that share the same previous ``rank``.
_LEVELS = ("rank", "key")


def suffix_array(symbols: DataFrame, doublings_per_sort: int = 3) -> DataFrame:
    """Add ``order`` and ``lcp`` to a materialised table of ``sequence, position, symbol, length``.

    Each row starts a suffix of ``length`` symbols at consecutive positions of its sequence; symbols
    are non-negative integers. ``order`` is the zero-based lexicographic index of the suffix, with
    ties broken by sequence and position. ``lcp`` is the length of the longest common prefix with
    the previous suffix in that order.
    """
    key_width = 1 << doublings_per_sort
    return materialize_result(
        symbols.sparkSession, lambda: _sort_suffixes(symbols, key_width)
    )


def _sort_suffixes(symbols: DataFrame, key_width: int) -> DataFrame:
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    sequence_window = Window.partitionBy("sequence")
    position_window = sequence_window.orderBy("position")
    columns = [*symbols.columns, "longest", "rank"]
    ranked = symbols.withColumns(
        {
            "longest": F.max("length").over(sequence_window),
            "rank": F.lit(0).cast("bigint"),
        }
    )
    prefix_len, rank_column, finished, keys = 1, "symbol", [], {}
    while True:
        lead_ranks = (
            F.when(
                F.col("length") > offset,
                F.lead(rank_column, offset).over(position_window),
            )
            for offset in range(prefix_len, key_width * prefix_len, prefix_len)
        )
        key = F.array(
            rank_column, *(rank.otherwise(_END) for rank in lead_ranks)
        ).alias("key")
        keyed = ranked.where(F.col("longest") >= prefix_len).select(*columns, key)
        indexed = _range_partition_and_sort(keyed.where(F.col("length") >= prefix_len))
        refined, has_split = _refine_ranks(indexed)
        keys[prefix_len], refined = indexed.select(
            *POSITION_COLUMNS, "key"
        ), refined.select(*columns, "order")
        prefix_len, rank_column = key_width * prefix_len, "rank"
        ranked = reduce(DataFrame.union, finished, refined)
        # If a sort splits no rank group, the ranks have converged.
        if prefix_len > max_length or not has_split:
            return _with_common_prefixes(ranked, keys).select(
                *symbols.columns, "order", "lcp"
            )
        finished.append(refined.where(F.col("length") < prefix_len))


def _range_partition_and_sort(keyed: DataFrame) -> DataFrame:
    """Range-partition and sort whole rank groups by ``key``; materialise with local row indices."""
    sort_columns = [F.col("key")[0], "key", *POSITION_COLUMNS]
    partitioned = keyed.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    partitioned = partitioned.withColumn("range", F.spark_partition_id())
    index_schema = "index bigint, rank_start bigint, key_start bigint"
    return materialize(
        partitioned.mapInArrow(
            _add_range_indices,
            f"{partitioned.schema.toNullable().toDDL()}, {index_schema}",
        )
    )


def _refine_ranks(indexed: DataFrame) -> tuple[DataFrame, bool]:
    """Return the rows with updated ``rank`` and ``order``, and whether any rank group was split.

    A suffix's rank is the order of the first suffix in its group. One summary row per partition
    identifies the groups that continue from the previous partition.
    """

    def aggregate_bounds(level: str) -> Column:
        return F.struct(F.min(level), F.max(level), F.max(f"{level}_start")).alias(
            level
        )

    is_split = F.bool_or(F.expr("key_start > rank_start")).alias("is_split")
    aggregations = F.count("*").alias("size"), is_split, *map(aggregate_bounds, _LEVELS)
    summaries = sorted(indexed.groupBy("range").agg(*aggregations).collect())
    offsets = list(accumulate((row.size for row in summaries), initial=0))
    run_starts = [
        list(_first_starts((row[level] for row in summaries), offsets))
        for level in _LEVELS
    ]
    offset_lookup = create_small_dataframe(
        indexed.sparkSession,
        zip((row.range for row in summaries), offsets, *run_starts),
        "range int, shift bigint, first_rank bigint, first_key bigint",
    )
    old_start, new_start = (
        f"if({level}_start = 0, first_{level}, shift + {level}_start)"
        for level in _LEVELS
    )
    refined = indexed.join(F.broadcast(offset_lookup), "range").selectExpr(
        *indexed.drop("rank").columns,
        f"rank + {new_start} - {old_start} AS rank",
        f"rank + shift + index - {old_start} AS order",
    )
    return refined, run_starts[0] != run_starts[1] or any(
        row.is_split for row in summaries
    )


def _first_starts(bounds: Iterable[tuple], offsets: list[int]) -> Iterator[int]:
    """Yield the global start of each partition's first run, possibly in an earlier partition."""
    run_value, run_start = None, 0
    for (first_value, last_value, last_start), offset in zip(bounds, offsets):
        start = run_start if first_value == run_value else offset
        run_value = last_value
        run_start = offset + last_start if last_start else start
        yield start


def _add_range_indices(batches: Batches) -> Batches:
    """Add each row's partition-local ``index`` and the start indices of its rank and key runs."""
    row_offset = 0
    last_run = dict.fromkeys(_LEVELS, (None, 0))
    for batch in filter(len, batches):
        indices = row_offset + np.arange(batch.num_rows)
        row_offset = row_offset + batch.num_rows
        batch = batch.append_column("index", pa.array(indices))
        for level, entries in zip(
            _LEVELS, (to_array(batch["rank"]), flatten_lists(batch["key"]))
        ):
            values, (previous, start) = (
                entries.reshape(batch.num_rows, -1),
                last_run[level],
            )
            is_run_start = np.append(
                np.any(values[0] != previous), np.diff(values, axis=0).any(axis=1)
            )
            starts = np.maximum.accumulate(np.where(is_run_start, indices, start))
            last_run[level] = values[-1], starts[-1]
            batch = batch.append_column(f"{level}_start", pa.array(starts))
        yield batch


def _with_common_prefixes(ranked: DataFrame, keys: dict[int, DataFrame]) -> DataFrame:
    """Add each suffix's LCP with its predecessor, comparing ``keys`` by decreasing prefix length.

    Most adjacent suffixes are equal or differ in their first symbol, so they need no lookup.
    """
    previous = F.struct(*POSITION_COLUMNS, "symbol", "rank").alias("before")
    pairs = ranked.join(
        ranked.select((F.col("order") + 1).alias("order"), previous), "order", "left"
    )
    is_equal = F.col("rank") == F.col("before.rank")
    first_symbol_differs = ~F.col("symbol").eqNullSafe(F.col("before.symbol"))
    trivial_lcp = F.when(is_equal, F.col("length")).when(first_symbol_differs, 0)
    pairs = materialize(pairs.withColumn("lcp", trivial_lcp))

    unresolved = pairs.where("lcp IS NULL").withColumn("lcp", F.lit(0))
    for prefix_len, key_table in sorted(keys.items(), reverse=True):
        for qualifier, key_column in (("", "mine"), ("before.", "theirs")):
            condition = F.expr(
                f"at_sequence = {qualifier}sequence AND at_position = {qualifier}position + lcp"
            )
            joined = unresolved.join(
                key_table.toDF("at_sequence", "at_position", "found"), condition, "left"
            )
            unresolved = joined.withColumnRenamed("found", key_column).drop(
                "at_sequence", "at_position"
            )
        first_mismatch = F.array_position(
            F.zip_with("mine", "theirs", lambda a, b: a != b), True
        )
        matched_len = prefix_len * F.coalesce(first_mismatch.cast("int") - 1, F.lit(0))
        unresolved = unresolved.withColumn("lcp", F.col("lcp") + matched_len).drop(
            "mine", "theirs"
        )
    return pairs.where("lcp IS NOT NULL").unionByName(unresolved)
