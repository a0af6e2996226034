"""Cluster group members with a pairwise predicate, without materializing all candidate pairs.

Members are compared in bounded blocks, and each comparison returns only a spanning forest. A large
group is first split into blocks that all include the same anchor member, which links a large set of
duplicates in linear time. Only the outliers ("strays"), the members outside the group's largest
component, then need to be compared with every other member.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import (
    Batches,
    list_lengths,
    lengths_to_offsets,
    to_array,
    to_batch,
)
from tastegrid.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tastegrid.llm.tables import join_lookup
from tastegrid.runtime.scratch import materialize, materialize_result


@dataclass(frozen=True)
class BlockConfig:
    """Block size limits, and the number of outlier blocks a group may have before regrouping.

    These bound the work per task and do not affect the result.
    """

    members: int = 512
    payload_bytes: int = 4 << 20
    stray_blocks: int = 16

    def needed(self, n_members: Column, payload_bytes: Column) -> Column:
        return F.ceil(
            F.greatest(n_members / self.members, payload_bytes / self.payload_bytes)
        )


@dataclass(frozen=True)
class Linker:
    """Links members by applying a pairwise ``test`` to their binary ``payloads`` (``id, payload``).

    ``test`` maps two arrays of payloads to a boolean matrix. ``regroup`` maps a DataFrame of ids to
    finer-grained memberships, in which any two ids that should be linked must share a group.
    """

    payloads: DataFrame
    test: Callable[[np.ndarray, np.ndarray], np.ndarray]
    blocks: BlockConfig = BlockConfig()
    regroup: Callable[[DataFrame], DataFrame] | None = None

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``connected_components`` of all pairs that share a group and pass ``test``.

        ``members`` is a materialized table of ``group, id, bytes``; ``bytes`` is the payload size.
        """
        return materialize_result(
            members.sparkSession, lambda: self._components(members)
        )

    def _components(self, members: DataFrame) -> DataFrame:
        with_anchors = materialize(
            join_lookup(members, self._distinct_groups(members), "group")
        )
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        anchor_blocks = F.when(F.col("id") == F.col("anchor"), all_blocks)
        assignments = with_anchors.withColumn("component", F.col("id")).withColumn(
            "block",
            F.explode(anchor_blocks.otherwise(F.array(_assign_block("blocks")))),
        )
        labels = connected_components(
            self._compare(self._packed(assignments).select("members"))
        )

        large_groups = with_anchors.where("blocks > 1").select("group", "id", "bytes")
        if large_groups.isEmpty():
            return labels
        unresolved = materialize(self._with_stray_blocks(large_groups, labels))
        if unresolved.isEmpty():
            return labels
        is_fragmented = F.col("stray_blocks") > self.blocks.stray_blocks
        if self.regroup and not unresolved.where(is_fragmented).isEmpty():
            fragmented = materialize(
                unresolved.where(is_fragmented).select("id", "bytes").distinct()
            )
            regrouped = materialize(
                self.regroup(fragmented.select("id")).join(fragmented, "id")
            )
            labels = labels.union(replace(self, regroup=None).components(regrouped))
            unresolved = unresolved.where(~is_fragmented)
        return connected_components(
            labels.union(self._compare(self._stray_tiles(unresolved)))
        )

    def _distinct_groups(self, members: DataFrame) -> DataFrame:
        """Deduplicate groups with identical members and return ``group, anchor, blocks``."""
        groups = members.groupBy("group").agg(
            F.count("*").alias("size"),
            F.min("id").alias("anchor"),
            F.bit_xor(F.xxhash64("id")).alias("signature"),
            self.blocks.needed(F.count("*"), F.sum("bytes")).alias("blocks"),
        )
        by_signature = groups.where("size > 1").groupBy(
            "size", "anchor", "signature", "blocks"
        )
        return by_signature.agg(F.min("group").alias("group")).select(
            "group", "anchor", "blocks"
        )

    def _with_stray_blocks(
        self, large_groups: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Reassign blocks in groups that have outliers, numbering the outlier blocks first."""
        labelled = join_lookup(large_groups, labels, "id", "left")
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "id"))
        )
        component_sizes = labelled.groupBy("group", "component").agg(
            F.count("*").alias("size"), F.sum("bytes").alias("bytes")
        )
        main = F.max(F.struct("size", "bytes", "component"))
        n_outlier_blocks = self.blocks.needed(
            F.sum("size") - main["size"], F.sum("bytes") - main["bytes"]
        )
        groups = component_sizes.groupBy("group").agg(
            main["component"].alias("main"),
            n_outlier_blocks.alias("stray_blocks"),
            self.blocks.needed(main["size"], main["bytes"]).alias("main_blocks"),
        )
        block = F.when(
            F.col("component") != F.col("main"), _assign_block("stray_blocks")
        )
        return join_lookup(
            labelled, groups.where("stray_blocks > 0"), "group"
        ).withColumn(
            "block",
            block.otherwise(F.col("stray_blocks") + _assign_block("main_blocks")),
        )

    def _stray_tiles(self, assignments: DataFrame) -> DataFrame:
        """Pair each outlier block with itself and with every later block in its group."""
        packed = self._packed(assignments, "stray_blocks", "main_blocks")
        block = F.col("block")
        n_outlier_blocks = F.col("stray_blocks")
        later_block = F.explode(
            F.sequence(block, n_outlier_blocks + F.col("main_blocks") - 1)
        )
        earlier_block = F.explode(
            F.sequence(F.lit(0), F.least(block, n_outlier_blocks - 1))
        )
        join_keys = ["group", "first", "second"]
        left = packed.where(block < n_outlier_blocks).select(
            "group", block, later_block, "members"
        )
        right = packed.select("group", earlier_block, block, "members")
        return (
            left.toDF(*join_keys, "members")
            .join(right.toDF(*join_keys, "others"), join_keys)
            .drop(*join_keys)
        )

    def _packed(self, assignments: DataFrame, *extra_keys: str) -> DataFrame:
        members = F.collect_list(F.struct("component", "payload")).alias("members")
        return (
            assignments.join(self.payloads, "id")
            .groupBy("group", "block", *extra_keys)
            .agg(members)
        )

    def _compare(self, blocks: DataFrame) -> DataFrame:
        """Return the edges within each block (one column) or between block pairs (two columns)."""
        predicate = self.test

        def link_blocks(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
            rows, columns = np.nonzero(predicate(left[1], right[1]))
            return contract_edges(left[0][rows], right[0][columns])

        def compare_batches(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                sides = [_unpack_blocks(column) for column in batch.columns]
                ids, components = zip(*map(link_blocks, sides[0], sides[-1]))
                yield to_batch(
                    id=np.concatenate(ids), component=np.concatenate(components)
                )

        return blocks.mapInArrow(compare_batches, EDGE_SCHEMA)


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("group", "id"), F.col(block_count_column))


def _unpack_blocks(blocks: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the component ids and payloads of each block."""
    components, payloads = map(to_array, blocks.flatten().flatten())
    bounds = pairwise(lengths_to_offsets(list_lengths(blocks)).tolist())
    return [(components[start:end], payloads[start:end]) for start, end in bounds]
