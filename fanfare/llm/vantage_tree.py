"""Per-shard vantage-point tree for batched maximum inner product search.

The inner product is not a metric, so the tree is built on unit vectors, whose Euclidean distances
satisfy the triangle inequality. This bounds the cosine similarity between a query and a node, which
is converted to an inner product bound using only the norms of the vectors in that node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 64

# Comparison tolerances, so that floating-point error never prunes a true neighbour.
_INNER_PRODUCT_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6

_MAX_PENDING_MATCHES = 1_000_000

_PROBE_QUERIES = 64
_RELAX_STEP = 0.7


@dataclass(frozen=True)
class VantagePointTree:
    """Array-backed vantage-point tree in which each node is a slice of `order`.

    The first half of a slice lies within the node's radius of its vantage point. `vantages` and
    `radii` are indexed by the midpoint of the slice.
    """

    vectors: np.ndarray
    order: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> VantagePointTree:
        points = _normalise_vectors(vectors)
        size = len(points)
        order = np.arange(size)
        vantages = np.zeros(size, np.int64)
        radii = np.zeros(size)
        stack = [(0, size)]
        while stack:
            low, high = stack.pop()
            if high - low <= LEAF_POINTS:
                continue
            mid = (low + high) // 2
            node_points = points[order[low:high]]
            # Pick the point farthest from the centroid to maximise the spread of distances.
            vantages[mid] = order[
                low + np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = _cosine_to_euclidean(node_points @ points[vantages[mid]])
            nearest_first = np.argsort(distances, kind="stable")
            order[low:high] = order[low:high][nearest_first]
            radii[mid] = distances[nearest_first[mid - low]]
            stack += [(low, mid), (mid, high)]
        return cls(vectors, order, vantages, radii)

    def search(self, queries: np.ndarray, k: int, relax: float) -> list[np.ndarray]:
        """Return the query index, vector index and inner product of each query's top `k` matches.

        A node is pruned if, with its distance lower bound scaled by `relax`, none of its vectors
        can reach the current k-th best score. Ties are broken by the lowest vector index.
        """
        points = _normalise_vectors(self.vectors)
        unit_queries = _normalise_vectors(queries)
        norms = (self.vectors / np.abs(self.vectors).max() * points).sum(axis=1)
        top_scores = np.full((len(queries), k), -np.inf)
        cutoffs = top_scores[:, 0].copy()

        # Initialise each query's score cutoff from the leaf it falls into.
        seed_leaves = self._leaves(
            points, unit_queries, lambda active, members, min_dist: min_dist <= 0
        )
        for active, members, cosines in seed_leaves:
            cutoffs[active] = _largest(top_scores[active], cosines * norms[members])[
                :, 0
            ]

        def may_match(
            active: np.ndarray, members: np.ndarray, min_dist: np.ndarray
        ) -> np.ndarray:
            max_cosine = (
                1 - np.clip(relax * (min_dist - _DISTANCE_TOLERANCE), 0, 2) ** 2 / 2
            )
            norm = np.where(max_cosine > 0, norms[members].max(), norms[members].min())
            return max_cosine * norm >= cutoffs[active] - _INNER_PRODUCT_TOLERANCE

        matches, num_pending = [], 0
        for active, members, cosines in self._leaves(points, unit_queries, may_match):
            scores = cosines * norms[members]
            top_scores[active] = _largest(top_scores[active], scores)
            cutoffs[active] = np.maximum(cutoffs[active], top_scores[active, 0])
            rows, columns = np.nonzero(
                scores >= cutoffs[active, None] - _INNER_PRODUCT_TOLERANCE
            )
            matches.append((active[rows], members[columns]))
            num_pending += len(rows)
            if num_pending > _MAX_PENDING_MATCHES:
                matches = [self._rank(queries, matches, k)[:2]]
                num_pending = 0
        return self._rank(queries, matches, k)

    def safe_factor(
        self, queries: np.ndarray, k: int, relax: float, min_recall: float
    ) -> float:
        """Return `relax`, reduced towards 1 until a sample of `queries` reaches `min_recall`."""
        # For small batches, estimating recall would cost more than an exact search.
        if relax == 1 or len(queries) <= _PROBE_QUERIES:
            return 1.0
        sample = np.random.default_rng(0).choice(queries, _PROBE_QUERIES, replace=False)

        def find_match_keys(factor: float) -> np.ndarray:
            query_indices, vector_indices, _ = self.search(sample, k, factor)
            return query_indices * len(self.vectors) + vector_indices

        exact_keys = find_match_keys(1.0)
        while (
            relax > 1
            and np.isin(exact_keys, find_match_keys(relax)).mean() < min_recall
        ):
            relax = max(relax * _RELAX_STEP, 1.0)
        return relax

    def _leaves(
        self, points: np.ndarray, unit_queries: np.ndarray, may_match: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, member indices and their cosines per leaf, pruning by `may_match`."""
        stack = [
            (0, len(points), np.arange(len(unit_queries)), np.zeros(len(unit_queries)))
        ]
        while stack:
            low, high, active, min_dist = stack.pop()
            members = self.order[low:high]
            should_visit = may_match(active, members, min_dist)
            active = active[should_visit]
            min_dist = min_dist[should_visit]
            if not len(active):
                continue
            if high - low <= LEAF_POINTS:
                yield active, members, unit_queries[active] @ points[members].T
                continue
            mid = (low + high) // 2
            vantage_dist = _cosine_to_euclidean(
                unit_queries[active] @ points[self.vantages[mid]]
            )
            signed_dist = vantage_dist - self.radii[mid]
            stack.append((mid, high, active, np.maximum(min_dist, -signed_dist)))
            stack.append((low, mid, active, np.maximum(min_dist, signed_dist)))

    def _rank(self, queries: np.ndarray, matches: list, k: int) -> list[np.ndarray]:
        query_indices, vector_indices = map(np.concatenate, zip(*matches))
        # Sum in a fixed order so that scores are identical across shards and machines.
        scores = np.zeros(len(vector_indices))
        for query_values, vector_values in zip(queries.T, self.vectors.T):
            scores += query_values[query_indices] * vector_values[vector_indices]
        return top_k_per_query(query_indices, vector_indices, scores, k)


def top_k_per_query(
    query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Filter the three columns to each query's top `k` rows, breaking ties by lowest vector id."""
    order = np.lexsort((vector_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[ranks < k]] for column in (query_ids, vector_ids, scores)]


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _largest(best: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Merge `more` into the row-wise top k in `best`, returning the new top k with its minimum first."""
    return np.partition(np.hstack([best, more]), more.shape[1], axis=1)[
        :, more.shape[1] :
    ]
