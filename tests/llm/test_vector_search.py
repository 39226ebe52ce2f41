"""Test vantage-point tree search against brute-force k-NN."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from fanfare.llm import vantage_tree
from fanfare.llm.queries import SEARCH_RELAXATION, nearest_embeddings
from fanfare.llm.vantage_tree import VantagePointTree
from fanfare.llm.vector_search import VectorIndex
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1].tolist()
        nearest = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(nearest[:k], 1)
        )


def count_compared_pairs(tree, queries, relaxation):
    with patch.object(
        vantage_tree, "_largest", wraps=vantage_tree._largest
    ) as largest_spy:
        tree.search(queries, 10, relaxation)
    return sum(call.args[1].size for call in largest_spy.call_args_list)


def test_unrelaxed_search_is_exact_with_varying_norms_ties_and_duplicates(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 6, (3000, 4)) * rng.choice(
        [-1.0, 0.01, 1.0, 7.0], (3000, 4)
    )
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(embeddings_df, shard_values=4000)
    result_df = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), 20, block_queries=64
    )
    assert index.shards > 2
    assert_same_rows(
        collect_tuples(result_df), brute_force_knn(vectors, range(0, 3000, 20), 20)
    )


def test_query_block_spanning_multiple_traversals_returns_all_results(spark):
    vectors = np.random.default_rng(3).normal(size=(1100, 3))
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    result_df = VectorIndex.build(embeddings_df).search(embeddings_df, 2)
    assert_same_rows(
        collect_tuples(result_df), brute_force_knn(vectors, range(1100), 2)
    )


def test_excess_tied_matches_are_pruned_during_traversal(monkeypatch):
    monkeypatch.setattr(vantage_tree, "_MAX_PENDING_MATCHES", 50)
    _, match_indices, scores = VantagePointTree.build(np.eye(300)).search(
        np.eye(300)[[200]], 4, 1.0
    )
    assert (match_indices.tolist(), scores.tolist()) == ([200, 0, 1, 2], [1, 0, 0, 0])


def test_pruning_and_relaxation_reduce_comparisons():
    vectors = np.random.default_rng(1).standard_normal((20_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantagePointTree.build(vectors)
    exact_count, relaxed_count = (
        count_compared_pairs(tree, vectors[:100], relaxation) for relaxation in (1, 3)
    )
    assert relaxed_count < exact_count / 2 and exact_count < 0.3 * 100 * len(vectors)


def test_recall_decreases_as_relaxation_increases(spark):
    embeddings_df = table(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(2000, 16)).tolist())),
    )
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.recall(queries_df, 10, 100) < 0.9 < index.recall(queries_df, 10, 1.5)


@pytest.mark.parametrize(("longest", "spread"), [(1.5, 0), (1000, 0), (1, 0.3), (1, 1)])
def test_relaxed_pruning_maintains_recall_with_varying_norms(longest, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 64))
    vectors *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[-1] *= longest
    query_indices, match_indices, _ = VantagePointTree.build(vectors).search(
        vectors[:100], 20, SEARCH_RELAXATION
    )
    expected = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, :20]
    assert (
        expected[query_indices] == match_indices[:, None]
    ).sum() > 0.97 * expected.size


def test_unrelaxed_search_is_exact_when_all_inner_products_are_negative():
    rng = np.random.default_rng(5)
    vectors = rng.random((3000, 3)) * rng.lognormal(0, 2, (3000, 1))
    queries = -rng.random((50, 3))
    _, match_indices, _ = VantagePointTree.build(vectors).search(queries, 10, 1.0)
    assert (
        match_indices.reshape(50, 10)
        == np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    ).all()


def test_job_reduces_relaxation_when_recall_is_low(spark, tmp_path):
    vectors = np.random.default_rng(6).normal(size=(3000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-1] *= 1.5
    table(spark, list(enumerate(vectors.tolist()))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = set(
        collect_tuples(nearest_embeddings(spark, str(tmp_path)), "query_id", "vec_id")
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 3000, 20), 20)
    }
    assert len(actual & expected) > 0.97 * len(expected)


def test_search_skips_invalid_rows_and_matches_only_equal_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [9.0, 9.0]),
        (3, [-1.0, 5.0]),
    ]
    rows += [(4, [1.0] * 5000), (5, [2.0] * 5000), (6, [1.0]), (None, [1.0, 1.0])]
    rows = table(spark, rows + list(enumerate(invalid_vectors, 10)))
    assert sorted(
        collect_tuples(VectorIndex.build(rows).search(rows, 20, relax=50))
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, -1.0),
        (4, 1, 5, 10_000.0),
        (5, 1, 4, 10_000.0),
    ]


def test_empty_index_returns_no_matches(spark):
    assert (
        VectorIndex.build(table(spark, []))
        .search(table(spark, [(1, [1.0])]), 5)
        .count()
        == 0
    )
