"""Distributed connected components over a DataFrame of edges."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.llm.storage import materialize_to_scratch
from tillhouse.llm.tasks import Batches, map_partitions
from tillhouse.operators.joins import lookup_join

EDGES_SCHEMA = "node long, root long"
Edges = tuple[np.ndarray, np.ndarray]

_EDGES_AT_ONCE = 500_000


def _build_star_edges(blocks: list[Edges]) -> Edges:
    """Return edges from each non-root node directly to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate(blocks, axis=1).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_indices = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_root_indices], nodes[parent[non_root_indices]]


def contract_edges(blocks: Iterable[Edges]) -> Iterator[Edges]:
    """Reduce a stream of edges to fewer edges with the same connectivity, using a bounded buffer."""
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += len(block[0])
        if n_buffered > _EDGES_AT_ONCE:
            buffer = [_build_star_edges(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered > _EDGES_AT_ONCE // 2:
                yield buffer.pop()
                n_buffered = 0
    if buffer:
        yield _build_star_edges(buffer)


def _contract_partition(batches: Batches) -> Iterator[Edges]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, leaving)")
    return (
        endpoints.groupBy("id")
        .agg(expr("max(leaving) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Each edge must point from a `node` to a smaller `root`. Each iteration contracts edges within
    partitions, then redirects every edge to its root's root (pointer jumping), which halves the
    remaining path lengths. The edge count never grows, and every iteration is materialized.
    """
    while True:
        edges = materialize_to_scratch(
            map_partitions(
                edges.hint("rebalance", "node"), _contract_partition, EDGES_SCHEMA
            ),
            "edges",
        )
        if _is_star_forest(edges):
            return edges
        min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        # Hooking step: keep each node's edge to its smallest root and link its other roots to that root.
        hooked_edges = lookup_join(edges, min_roots, "node").selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )
        parents = min_roots.withColumnRenamed("node", "root")
        edges = lookup_join(hooked_edges, parents, "root", "left").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
