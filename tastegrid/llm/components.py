"""Connected components over a distributed edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.batches import Batches, to_array, to_batch
from tastegrid.llm.tables import join_lookup
from tastegrid.runtime.limits import pieces
from tastegrid.runtime.scratch import materialize, materialize_result

EDGE_SCHEMA = "id bigint, component bigint"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``id, component``, mapping each non-root id to the smallest id in its component.

    ``edges`` has two id columns, is undirected and may contain duplicates. In each iteration, every
    task contracts its partition of about ``links_per_task`` edges to stars. Pointer jumping then
    redirects each edge to its target's parent, which halves the paths that span partitions.
    """
    return materialize_result(
        edges.sparkSession, lambda: _contract_to_stars(edges, links_per_task)
    )


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges to stars: one edge from each non-root id to its smallest reachable id."""
    ids, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = codes.reshape(2, -1)
    labels = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = labels != np.arange(len(ids))
    return ids[is_non_root], ids[labels[is_non_root]]


def _contract_to_stars(edges: DataFrame, links_per_task: int) -> DataFrame:
    # Edges may start out skewed to one id. After a contraction, an id has at most one per task.
    edges = materialize(edges.toDF("id", "component"))
    keys = ["id", "component"]
    while (num_tasks := pieces(edges.count(), links_per_task)) > 1:
        forest = materialize(
            edges.repartition(num_tasks, *keys).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        parents = materialize(
            forest.groupBy("id").agg(F.min("component")).toDF("component", "above")
        )
        with_parents = materialize(join_lookup(forest, parents, "component", "left"))
        num_edges, num_updates = with_parents.agg(
            F.count("*"), F.count("above")
        ).first()
        if not num_updates and num_edges == parents.count():
            return forest
        edges = with_parents.select(
            "id", F.coalesce("above", "component").alias("component")
        )
        keys = ["id"]
    return edges.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)


def _contract_partition(batches: Batches) -> Batches:
    if buffered := list(batches):
        ids, components = contract_edges(
            *map(to_array, pa.Table.from_batches(buffered).columns)
        )
        yield to_batch(id=ids, component=components)
