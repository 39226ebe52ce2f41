"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id, so clustered or duplicate vectors do not skew the shards. Each
query block searches every shard, and the per-shard results are merged. Shards are replicated per
block and blocks per shard, so replication is cheapest when the two are the same size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.llm.vantage_tree import VantagePointTree, top_k_per_query
from fanfare.operators.ordered import top_per_group
from fanfare.sources.storage import materialize

# Arrays serialised per shard. Vectors are deduplicated; `id_starts` holds their offsets into `ids`.
_ARRAY_DTYPES = {
    "vectors": "<f8",
    "order": "<i8",
    "vantages": "<i8",
    "radii": "<f8",
    "ids": "<i8",
    "id_starts": "<i8",
}
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_PART_VALUES = 2**20

# Query batch size for a tree traversal, which limits the number of matches held in memory.
_QUERIES_PER_TRAVERSAL = 1024


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index over a table of `vec_id` and `embedding`, with one row of `trees` per tree.

    Both indexed rows and queries are dropped if the id is null, or if the vector is null, empty,
    zero, or has a null or non-finite component. Only vectors of the same dimensionality are
    compared, and ids are deduplicated within each dimensionality. Other columns are ignored.
    """

    trees: DataFrame
    shards: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_values: int = _PART_VALUES) -> VectorIndex:
        """Index all valid rows, in shards of about `shard_values` vector components."""
        valid_df = _filter_valid_vectors(vectors)
        num_shards = (
            valid_df.agg(F.sum("dimensions")).first()[0] or 0
        ) // shard_values + 1
        schema = ", ".join(
            [
                "dimensions INT, shard BIGINT",
                *(f"`{name}` BINARY" for name in _ARRAY_DTYPES),
            ]
        )
        by_shard = valid_df.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
            "dimensions", "shard"
        )
        return cls(materialize(by_shard.applyInArrow(_build_shard, schema)), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        relax: float = 1.0,
        block_queries: int = 16_384,
        min_recall: float | None = None,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the double-precision inner product of the original vectors. Ties are broken by
        the lowest id, and self-matches are excluded. The search is exact when `relax` is 1. Larger
        values prune more and may miss neighbours; use `recall` to measure this. If `min_recall` is
        set, each shard samples queries from each block and reduces `relax` until the sample reaches
        that recall within the shard. This is an estimate, not a per-query guarantee.

        A block holds up to about `block_queries` queries, or fewer for high-dimensional vectors.
        """
        if k < 1 or not 1 <= relax < math.inf:
            raise ValueError("the count must be positive, and the factor at least 1")
        if min_recall is not None and not 0 < min_recall <= 1:
            raise ValueError("the recall must be above 0 and at most 1")
        valid_df = _filter_valid_vectors(queries)
        num_rows, num_values = valid_df.agg(F.count("*"), F.sum("dimensions")).first()
        num_blocks = (
            max(num_rows // block_queries, (num_values or 0) // _PART_VALUES) + 1
        )
        cogroup_keys = ["dimensions", "shard", "block"]
        trees_df = self.trees.withColumn("block", _explode_partition_ids(num_blocks))
        blocks_df = valid_df.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        matches_df = (
            trees_df.groupBy(cogroup_keys)
            .cogroup(blocks_df.groupBy(cogroup_keys))
            .applyInArrow(
                lambda tree, block: _search_shard(tree, block, k, relax, min_recall),
                "query_id BIGINT, vec_id BIGINT, score DOUBLE",
            )
        )
        top_k_df = top_per_group(
            matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, relax: float) -> float:
        """Return recall@k for `queries` at the given `relax` factor, relative to an exact search."""
        approx_df = self.search(queries, k, relax).select(
            "query_id", "vec_id", F.expr("1 AS hit")
        )
        exact_df = self.search(queries, k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        hits, total = exact_df.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    df = rows.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_df = df.filter(F.isnotnull("id") & is_finite & is_nonzero)
    return valid_df.withColumn("dimensions", F.size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.expr(f"explode(sequence(0L, {num_partitions - 1}L))")


def _deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    ids, first_indices = np.unique(rows["id"].to_numpy(), return_index=True)
    if len(ids) < len(rows):
        order = np.lexsort(vectors.T[::-1])
        first_indices = order[
            np.unique(rows["id"].to_numpy()[order], return_index=True)[1]
        ]
    return ids, vectors[first_indices]


def _build_shard(rows: pa.Table) -> pa.Table:
    ids, vectors = _deduplicate_by_id(rows)
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    # Order the distinct vectors by their lowest id so that the tree can break ties by index.
    unique_indices, id_counts = np.unique(first_indices[inverse], return_counts=True)
    arrays = vars(VantagePointTree.build(vectors[unique_indices])) | {
        "ids": ids[np.argsort(first_indices[inverse], kind="stable")],
        "id_starts": np.append(0, np.cumsum(id_counts)),
    }
    blobs = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table(
        {"dimensions": rows["dimensions"][:1], "shard": rows["shard"][:1], **blobs}
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, relax: float, min_recall: float | None
) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCHES_SCHEMA.empty_table()
    arrays = {
        name: np.frombuffer(shard[name][0].as_py(), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    }
    ids = arrays.pop("ids")
    id_starts = arrays.pop("id_starts")
    query_ids, queries = _deduplicate_by_id(block)
    tree = VantagePointTree(
        arrays.pop("vectors").reshape(-1, queries.shape[1]), **arrays
    )
    if min_recall is not None:
        relax = tree.safe_factor(queries, k + 1, relax, min_recall)

    def search_batch(batch: slice) -> pa.Table:
        # Fetch one extra neighbour to allow for a self-match.
        query_idx, vector_idx, scores = tree.search(queries[batch], k + 1, relax)
        matches, id_offsets = np.nonzero(
            np.arange(k + 1) < np.diff(id_starts)[vector_idx, None]
        )
        src_ids = query_ids[batch][query_idx[matches]]
        dst_ids = ids[id_starts[vector_idx[matches]] + id_offsets]
        not_self = src_ids != dst_ids
        top_k = top_k_per_query(
            src_ids[not_self], dst_ids[not_self], scores[matches][not_self], k
        )
        return pa.table(top_k, schema=_MATCHES_SCHEMA)

    starts = range(0, len(queries), _QUERIES_PER_TRAVERSAL)
    return pa.concat_tables(
        search_batch(slice(i, i + _QUERIES_PER_TRAVERSAL)) for i in starts
    )
