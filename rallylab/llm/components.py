"""Connected components of a graph with integer nodes.

Edges are first contracted within each partition. Components that span partitions are then merged by alternating
large-star and small-star steps (Kiveris et al., SoCC 2014), which converge in few iterations even on long chains.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.operators.relational import join_lookup
from rallylab.workspace import IterationCheckpointer

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def _link_to_roots(edge_arrays: list[np.ndarray]) -> np.ndarray:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]


def contract_edges(
    edge_arrays: Iterable[np.ndarray], capacity: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract arrays of shape (2, n_edges) into ``EDGE_SCHEMA`` batches with the same connected components.

    At most about ``capacity`` edges are buffered at a time.
    """
    buffer = []
    n_buffered = 0
    column_names = ["node", "parent"]
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > capacity:
            buffer = [_link_to_roots(buffer)]
            n_buffered = buffer[0].shape[1]
            if n_buffered > capacity // 2:
                yield pa.record_batch(list(buffer.pop()), column_names)
                n_buffered = 0
    if n_buffered:
        yield pa.record_batch(list(_link_to_roots(buffer)), column_names)


def _contract_partitions(edges: DataFrame, capacity: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges((np.stack(batch.columns) for batch in batches), capacity)

    return edges.coalesce(max(math.ceil(edges.count() / capacity), 1)).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _with_min_parent(edges: DataFrame, of: str, spread_by: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(of)).agg(
        F.min("parent").alias("lowest")
    )
    return join_lookup(edges, min_parents, [of], spread_by)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the parent of each edge with that parent's own smallest parent, if it has one."""
    joined = _with_min_parent(edges, of="parent", spread_by="node")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only the smallest parent of each node, and connect the node's other parents to it."""
    joined = _with_min_parent(edges, of="node", spread_by="parent")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("links") > 1)).count() == 0


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``, as produced by :func:`contract_edges`.
    """
    checkpoint = IterationCheckpointer().advance
    edges = checkpoint(_contract_partitions(checkpoint(edges), links_per_task))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        edges = checkpoint(_contract_partitions(edges, links_per_task))
    return edges.withColumnRenamed("parent", "root")
