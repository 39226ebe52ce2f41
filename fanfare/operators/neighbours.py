"""Approximate nearest-neighbour join for low-dimensional points, with a guaranteed error bound.

A k-d tree built from a bounded sample partitions the candidates into equal-sized cells. Each query
first searches its nearest cell to bound the distance to its k-th neighbour, then searches only the
cells that could contain a candidate closer by more than the `slack` factor.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.operators.ordered import top_per_group
from fanfare.sources.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 512
# Limits the size of the tree, its sample and its bounding boxes, which are broadcast or collected.
_MAX_DEPTH = 16
_SAMPLES_PER_LEAF = 8
# Maximum number of rows from each side (queries and candidates) in one cogroup.
_GROUP_SIZE = 20_000
_MAX_DISTANCES_PER_BATCH = 2_000_000
_LEAF_POINT_SCHEMA = "id STRING, point ARRAY<DOUBLE>, cell BIGINT"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slack: float = 1.05,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the `k` nearest candidates per query `id` as `neighbour`, `distance` and `rank`.

    Both inputs need a string `id` and a `point` array of doubles. Each distance is at most `slack`
    times the distance to the true neighbour of the same rank; `slack=1` gives exact results.
    """
    # At most k candidates with identical coordinates are ever needed.
    candidates = materialize(
        top_per_group(candidates, ["point"], ["id"], k, "copy").drop("copy")
    )
    candidate_count = candidates.count()
    if candidate_count == 0:
        return candidates.selectExpr(
            "id", "id AS neighbour", "0D AS distance", "0 AS rank"
        )
    depth = min(((candidate_count - 1) // cell_size).bit_length(), _MAX_DEPTH)
    leaf_points = materialize(_assign_leaves(candidates, candidate_count, depth))
    boxes = _BoundingBoxes.around(leaf_points, depth)
    num_shards = ceil(candidate_count / 2**depth / _GROUP_SIZE)

    def search(df: DataFrame) -> DataFrame:
        probes = df.mapInArrow(boxes.route, _LEAF_POINT_SCHEMA)
        return _search_leaves(materialize(probes), leaf_points, k, num_shards)

    initial_matches = materialize(search(queries.select("id", "point")))
    radius = F.when(
        F.count("*") >= k, F.sort_array(F.collect_list("distance"))[k - 1] / slack
    )
    radii = initial_matches.groupBy("id").agg(
        radius.otherwise(float("inf")).alias("radius")
    )
    matches = initial_matches.union(
        search(queries.select("id", "point").join(radii, "id"))
    )
    return top_per_group(matches, ["id"], ["distance", "neighbour"], k, "rank")


def _assign_leaves(
    candidates: DataFrame, candidate_count: int, depth: int
) -> DataFrame:
    """Add each candidate's k-d tree leaf as `cell`. Node n has children 2n and 2n+1."""
    # Add a tiny per-candidate jitter so splits can separate equal coordinates.
    jitter = F.hash("id") * 1e-18
    jittered = candidates.withColumn(
        "nudged", F.transform("point", lambda value: value + jitter)
    )
    sample_size = _SAMPLES_PER_LEAF << depth
    sample = (
        jittered.select("nudged")
        .sample(min(1.0, sample_size / candidate_count), seed=0)
        .limit(2 * sample_size)
    )
    axes = np.zeros(2**depth, int)
    splits = np.zeros(2**depth)
    points_by_node = {1: _to_matrix(sample.toArrow()["nudged"])}
    for node in range(1, 2**depth):
        points = points_by_node.pop(node)
        if len(points):
            axes[node] = points.var(axis=0).argmax()
            points = points[points[:, axes[node]].argsort()]
            splits[node] = np.median(points[:, axes[node]])
        points_by_node[2 * node], points_by_node[2 * node + 1] = np.array_split(
            points, 2
        )

    def traverse_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["nudged"])
            node = np.ones(len(batch), np.int64)
            for _ in range(depth):
                node = 2 * node + (
                    points[np.arange(len(batch)), axes[node]] > splits[node]
                )
            yield batch.select(["id", "point"]).append_column("cell", pa.array(node))

    return jittered.mapInArrow(traverse_tree, _LEAF_POINT_SCHEMA)


@dataclass(frozen=True)
class _BoundingBoxes:
    """Axis-aligned minimum bounding boxes of the candidates under each k-d tree node."""

    depth: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, leaf_points: DataFrame, depth: int) -> _BoundingBoxes:
        extents = (
            leaf_points.select("cell", F.posexplode("point").alias("axis", "value"))
            .groupBy("cell", "axis")
            .agg(F.min("value"), F.max("value"))
        )
        cell, axis, minima, maxima = (
            column.to_numpy() for column in extents.toArrow().columns
        )
        low = np.full((2 << depth, axis.max() + 1), np.inf)
        high = -low
        for level in range(depth + 1):
            np.minimum.at(low, (cell >> level, axis), minima)
            np.maximum.at(high, (cell >> level, axis), maxima)
        return cls(depth, low, high)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route queries to their nearest cell or, given a `radius`, all other cells within it."""
        for batch in batches:
            points = _to_matrix(batch["point"])
            rows = np.arange(len(batch))
            cell = self._nearest(points)
            if "radius" in batch.column_names:
                nearest_cell = cell
                rows, cell = self._within(points, batch["radius"].to_numpy())
                is_other_cell = cell != nearest_cell[rows]
                rows = rows[is_other_cell]
                cell = cell[is_other_cell]
            yield batch.select(["id", "point"]).take(rows).append_column(
                "cell", pa.array(cell)
            )

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                self._gap(points, 2 * node + 1) < self._gap(points, 2 * node)
            )
        return node

    def _within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            rows = np.tile(rows, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            in_radius = self._gap(points[rows], node) < radius[rows]
            rows, node = rows[in_radius], node[in_radius]
        return rows, node

    def _gap(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        axis_distances = np.maximum(self.low[node] - points, points - self.high[node])
        return np.linalg.norm(axis_distances.clip(min=0), axis=1)


def _search_leaves(
    probes: DataFrame, leaf_points: DataFrame, k: int, num_shards: int
) -> DataFrame:
    """Find each probe's `k` nearest candidates in its cell, salting skewed cells on both sides."""

    def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, candidate_idx, distances = _nearest(
            _to_matrix(queries["point"]), _to_matrix(candidates["point"]), k
        )
        ids = {
            "id": queries["id"].take(query_idx),
            "neighbour": candidates["id"].take(candidate_idx),
        }
        return pa.table({**ids, "distance": distances})

    # Safe to broadcast: one row per cell, and the tree depth limits the number of cells.
    salt_counts = F.broadcast(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / _GROUP_SIZE).alias("parts"))
    )
    id_hash = F.xxhash64("id")
    part_count = F.col("parts")
    shard_count = F.lit(num_shards).cast("long")
    salted_probes = probes.join(salt_counts, "cell").withColumns(
        {
            "part": F.pmod(id_hash, part_count),
            "shard": F.explode(F.sequence(F.lit(0), shard_count - 1)),
        }
    )
    salted_candidates = leaf_points.join(salt_counts, "cell").withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0), part_count - 1)),
            "shard": F.pmod(id_hash, shard_count),
        }
    )
    group_keys = ["cell", "part", "shard"]
    return (
        salted_probes.drop("parts")
        .groupBy(*group_keys)
        .cogroup(salted_candidates.drop("parts").groupBy(*group_keys))
        .applyInArrow(search_group, "id STRING, neighbour STRING, distance DOUBLE")
    )


def _nearest(queries: np.ndarray, candidates: np.ndarray, k: int) -> list[np.ndarray]:
    """Run a brute-force k-NN search and return query indices, candidate indices and distances."""
    k = min(k, len(candidates))
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    batch_size = _MAX_DISTANCES_PER_BATCH // max(len(candidates), 1) + 1
    for start in range(0, len(queries) if k else 0, batch_size):
        batch = queries[start : start + batch_size]
        sq_distances = sum(
            np.subtract.outer(q, c) ** 2 for q, c in zip(batch.T, candidates.T)
        )
        rows = np.repeat(np.arange(len(batch)), k)
        columns = sq_distances.argpartition(k - 1, axis=1)[:, :k].ravel()
        results.append((rows + start, columns, np.sqrt(sq_distances[rows, columns])))
    return [np.concatenate(parts) for parts in zip(*results)]


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(points))
    return values.reshape(len(points), -1) if len(points) else np.empty((0, 0))
