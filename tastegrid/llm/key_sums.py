"""Sum a large lookup table's values over long lists of 64-bit hashes without exploding the lists.

Both sides are hash-partitioned by key, with one packed row per shard and batch. The shards are
joined in sequential passes, so only one pass's shuffle data is on disk at a time.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    lengths_to_offsets,
    to_array,
    to_batch,
    rebatch,
)
from tastegrid.llm.texts import (
    hash_buckets,
    byte_lengths,
    to_binary_array,
    joined_bytes,
    mix64,
    release_memory,
    segment_ids,
    segment_remaining_lengths,
    sort_hashes,
)
from tastegrid.operators.reduction import reduce_batches
from tastegrid.runtime.limits import Limits, pieces
from tastegrid.runtime.scratch import materialize_result

_KEY_BYTES = 8
_KEYS_PER_SHARD = 1_000_000
_MAX_PARTS = 8
_MIN_SHARDS_PER_CORE = 2
# A skewed shard gets one extra task per this multiple of the mean shard size.
_SHARES_PER_TASK = 1.5
# Lookup table rows are small, so a batch can hold many more of them.
_TABLE_SPAN = 32
# For each key, ``beside`` holds its row id (probe side) or its value (build side).
_PACKED_SCHEMA = "task int, keys binary, beside binary"


def sum_values(lists: DataFrame, table: DataFrame) -> DataFrame:
    """Return ``row, total`` for each row of materialized ``lists`` with non-empty binary ``keys``.

    ``table`` has one ``key, value`` row per key. Every occurrence of a key in a list is counted,
    and keys missing from the table contribute 0.
    """
    spark = lists.sparkSession
    num_keys = (lists.agg(F.sum(F.length("keys"))).first()[0] or 0) // _KEY_BYTES
    min_shards = pieces(num_keys + table.count(), _KEYS_PER_SHARD)
    shards_per_pass = max(
        _MIN_SHARDS_PER_CORE * Limits.of(spark).cores, pieces(min_shards, _MAX_PARTS)
    )
    num_passes = pieces(min_shards, shards_per_pass)
    tasks = _tasks_per_shard(lists, num_passes * shards_per_pass)

    def run_pass(pass_index: int) -> DataFrame:
        pass_tasks = tasks * (np.arange(len(tasks)) % num_passes == pass_index)
        pass_table = table.where(F.pmod("key", F.lit(num_passes)) == pass_index)
        return materialize_result(
            spark, partial(_sum_shards, lists, pass_table, pass_tasks)
        )

    return _sum_per_row(reduce(DataFrame.union, map(run_pass, range(num_passes))))


def lookup_values(
    probe_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value for each probe key (0 if missing) and a mask of the missing keys."""
    result = np.zeros(len(probe_keys))
    is_missing = np.ones(len(probe_keys), bool)
    if not len(sorted_keys):
        return result, is_missing
    order, sorted_probes = sort_hashes(probe_keys)
    indices = sorted_keys.searchsorted(sorted_probes, "right") - 1
    hits = np.flatnonzero(sorted_keys[indices] == sorted_probes)
    result[order[hits]], is_missing[order[hits]] = values[indices[hits]], False
    return result, is_missing


def _tasks_per_shard(lists: DataFrame, num_shards: int) -> np.ndarray:
    """Return the task count for each shard: usually one, but more for shards with hot keys."""

    def count_keys(batch: pa.RecordBatch) -> np.ndarray:
        shard_ids = hash_buckets(_unpack_int64(batch["keys"]), num_shards)
        return np.bincount(shard_ids, minlength=num_shards).astype(float)

    shard_sizes = reduce_batches(lists.select("keys"), np.zeros(num_shards), count_keys)
    return 1 + (shard_sizes // (_SHARES_PER_TASK * max(shard_sizes.mean(), 1))).astype(
        np.int64
    )


def _sum_shards(lists: DataFrame, table: DataFrame, tasks: np.ndarray) -> DataFrame:
    """Sum over shards with non-zero ``tasks``, replicating each table shard to all its tasks."""
    task_offsets = lengths_to_offsets(tasks)

    def pack_probe_side(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            keys = _unpack_int64(batch["keys"])
            row_ids = np.repeat(
                to_array(batch["row"]), byte_lengths(batch["keys"]) // _KEY_BYTES
            )
            shards = hash_buckets(keys, len(tasks))
            selected = np.flatnonzero((tasks > 0)[shards])
            keys = keys[selected]
            row_ids = row_ids[selected]
            shards = shards[selected]
            salts = mix64(row_ids.view(np.uint64)).view(np.int64) % tasks[shards]
            yield _packed(task_offsets[shards] + salts, keys, row_ids)

    def pack_build_side(batches: Batches) -> Batches:
        for batch in rebatch(batches, _TABLE_SPAN):
            keys = to_array(batch["key"])
            values = to_array(batch["value"])
            shards = hash_buckets(keys, len(tasks))
            replicas = segment_ids(tasks[shards])
            salts = segment_remaining_lengths(tasks[shards]) - 1
            yield _packed(
                task_offsets[shards[replicas]] + salts, keys[replicas], values[replicas]
            )

    probe_df = lists.mapInArrow(pack_probe_side, _PACKED_SCHEMA).withColumn(
        "asks", F.lit(True)
    )
    build_df = table.mapInArrow(pack_build_side, _PACKED_SCHEMA).withColumn(
        "asks", F.lit(False)
    )
    by_task = (
        probe_df.union(build_df)
        .repartitionById(int(task_offsets[-1]), "task")
        .groupBy("task")
    )
    return _sum_per_row(
        by_task.applyInArrow(_lookup_and_sum, "row bigint, total double")
    )


def _lookup_and_sum(packs: pa.Table) -> pa.Table:
    def unpack_side(mask: pa.ChunkedArray) -> list[np.ndarray]:
        return [
            _unpack_int64(packs[n].filter(mask).combine_chunks())
            for n in ("keys", "beside")
        ]

    (probe_keys, row_ids), (keys, values) = unpack_side(packs["asks"]), unpack_side(
        pc.invert(packs["asks"])
    )
    (order, sorted_keys), encoded_rows = (
        sort_hashes(keys),
        pa.array(row_ids).dictionary_encode(),
    )
    probe_values, _ = lookup_values(
        probe_keys, sorted_keys, values.view(np.float64)[order]
    )
    totals = np.bincount(to_array(encoded_rows.indices), probe_values).astype(
        np.float64
    )
    release_memory()
    return pa.table({"row": encoded_rows.dictionary, "total": totals})


def _sum_per_row(totals: DataFrame) -> DataFrame:
    return totals.groupBy("row").agg(F.sum("total").alias("total"))


def _packed(tasks: np.ndarray, keys: np.ndarray, beside: np.ndarray) -> pa.RecordBatch:
    sizes = np.bincount(tasks)
    order = np.argsort(tasks.astype(np.min_scalar_type(len(sizes))), kind="stable")
    active_tasks = np.flatnonzero(sizes)
    return to_batch(
        task=active_tasks.astype(np.int32),
        keys=to_binary_array(sizes[active_tasks], keys[order]),
        beside=to_binary_array(sizes[active_tasks], beside[order]),
    )


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return np.require(joined_bytes(packed).view(np.int64), requirements="A")
