"""Connected components of a graph of any diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which need O(log^2 n) iterations. Before each iteration, every task also
contracts the components within its own partition, so most graphs converge much sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.session import pickle_by_value
from tallyhouse.storage.scratch import IterationCheckpointer


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``.

    ``edges_df`` has two non-null columns. Root nodes get no row of their own.
    """
    edges = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("parent"),
    )
    edges = edges.filter("node <> parent")
    checkpointer = IterationCheckpointer()
    while True:
        # Rebalancing co-locates edges with the same parent, but splits skewed partitions.
        edges = checkpointer.store(
            edges.hint("rebalance", "parent").mapInArrow(
                pickle_by_value(_contract_partition), edges.schema
            )
        )
        if _has_converged(edges):
            return edges.distinct().withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single parent and no parent has a parent of its own."""
    memberships = edges.selectExpr("explode(array(node, parent)) AS member", "parent")
    return (
        memberships.distinct().groupBy("member").count().filter("count > 1").isEmpty()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint every edge from its parent to that parent's minimum parent."""
    joined = lookup(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node, and each of its other parents, to its minimum parent."""
    joined = lookup(edges, _min_parents(edges), "node", "inner")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with direct edges to the minimum node of each local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    parent_idx, node_idx = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("parent", "node")
    )
    root = np.arange(len(nodes))
    while (root[parent_idx] != root[node_idx]).any():
        np.minimum.at(
            root,
            np.maximum(root[parent_idx], root[node_idx]),
            np.minimum(root[parent_idx], root[node_idx]),
        )
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    yield from pa.table(
        {"node": nodes.take(children), "parent": nodes.take(root[children])}
    ).to_batches(100_000)
