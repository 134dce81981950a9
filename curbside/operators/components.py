"""Connected components by iterative graph contraction.

In each pass, every task runs union-find on its local edges and assigns a root to each node. A node
assigned different roots by different tasks links those roots, and these links form the next, smaller graph.
Roots are chosen by hashed node ID, so even a long chain shrinks by a constant factor per pass,
and a task never holds more than ``CHUNK_EDGES`` edges, regardless of component size.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.joins import join_lookup
from curbside.storage.scratch import materialize, materialize_with_metrics

CHUNK_EDGES = 2_000_000

# The multiplier is odd, so the hash is a bijection on 64-bit integers.
_HASH_MULTIPLIER = 0x5851F42D4C957F2D

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each integer node in the edge list ``(a, b)`` with its connected ``component``.

    The label is the ID of one of the component's nodes. Nodes without an edge are not returned.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    roots = materialize(
        symmetric_edges.mapInArrow(
            _contract_edges, "node bigint, root bigint, priority bigint"
        )
    )
    labels = roots.groupBy("node").agg(F.min_by("root", "priority").alias("component"))
    conflicts = roots.join(labels, "node").filter("root != component")
    contracted_edges, metrics = materialize_with_metrics(
        conflicts.selectExpr("root AS a", "component AS b").distinct()
    )
    if not metrics["rows"]:
        return labels

    merged_labels = connected_components(contracted_edges).selectExpr(
        "node AS component", "component AS merged"
    )
    relabelled = join_lookup(
        labels, merged_labels, ["component"], spread_by="node", how="left"
    )
    return relabelled.selectExpr("node", "coalesce(merged, component) AS component")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= CHUNK_EDGES:
            yield find_local_roots(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield find_local_roots(pa.Table.from_batches(chunk))


def find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the connected node with the lowest priority value, using vectorized union-find."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities, first_index, inverse_index = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    left, right = np.split(inverse_index, 2)
    root = np.arange(len(priorities))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints[first_index]
    return pa.record_batch(
        {"node": nodes, "root": nodes[root], "priority": priorities[root]}
    )
