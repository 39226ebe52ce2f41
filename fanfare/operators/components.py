"""Connected components in a number of iterations logarithmic in the graph size."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.operators.skew import lookup_join
from fanfare.sources.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, given edges (`a`, `b`) of string or integer ids.

    Each iteration range-partitions the edges evenly, which also splits high-degree nodes, and
    contracts each partition to its local roots. A node in several partitions links its roots, and
    those links form the next, smaller graph. Roots are chosen at random, so even a long chain
    shrinks by a constant factor. Every iteration is materialized to shared storage.
    """
    parent_mappings = []
    edges = materialize(edges.select("a", "b"))
    while edge_count := edges.count():
        roots = materialize(
            _contract_edges(
                edges, ceil(edge_count / edges_per_task), seed=len(parent_mappings)
            )
        )
        parent = F.array_min("roots")
        parent_mappings.append(roots.select("node", parent.alias("component")))
        root_edges = roots.select(parent.alias("a"), F.explode("roots").alias("b"))
        edges = materialize(root_edges.filter("a != b").distinct())

    labels = (
        parent_mappings.pop() if parent_mappings else edges.toDF("node", "component")
    )
    for parents in reversed(parent_mappings):
        final_labels = labels.toDF("component", "final")
        resolved = lookup_join(
            parents, final_labels, "component", "left", spread_by="node"
        )
        labels = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return each node with its local `roots`, at most one per partition that contains it."""
    node_type = dict(edges.dtypes)["a"]
    if num_partitions == 1:
        partitioned = edges.coalesce(1)
    else:
        partitioned = edges.union(edges.select("b", "a")).repartitionByRange(
            num_partitions, "a", "b"
        )
    hash_cols = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_lot") for endpoint in "ab"
    )
    return (
        partitioned.select("a", "b", *hash_cols)
        .mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest hash in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[indices] = np.concatenate([edges["a_lot"], edges["b_lot"]])
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    a, b = np.split(np.argsort(hash_order)[indices], 2)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes.take(root)})
