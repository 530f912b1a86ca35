"""Connected components of a graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A chain of n nodes takes about log n iterations, and the
edge count never grows. Between iterations, edges are also contracted within each partition, which
eliminates most of the iterations on a sparse graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.operators.partitioning import prepare_for_skew_join
from starloom.session import checkpoint_dataframe

# Number of Arrow edge batches a task merges at a time, which bounds its memory use.
BATCHES_PER_MERGE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two non-null columns of the same type. Edges are treated as undirected.
    """
    contracted = checkpoint_dataframe(
        _contract_within_partitions(edges.toDF("node", "root"))
    )
    while not _is_star_forest(contracted):
        contracted = checkpoint_dataframe(
            _contract_within_partitions(_small_star(_large_star(contracted)))
        )
    return contracted


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_roots, "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )


def contract_to_stars(
    src: pa.Array | np.ndarray, dst: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Contract edges in memory, mapping each non-root `node` to its smallest reachable `root`."""
    endpoints = pa.chunked_array([src, dst])
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        edge_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars in bounded chunks, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_MERGE):
            yield contract_to_stars(*pa.concat_batches(chunk).columns)

    return edges.mapInArrow(contract_partition, edges.schema.simpleString())
