"""Test source mixing against hand-computed targets and a reference sort by sampling hash."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fanfare.llm.mixing import Mixture, round_robin_weights, named_weights
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, split_words
from tests.support import assert_same_rows, records, collect_tuples


def make_source_documents(**doc_counts):
    """Build the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def get_source_targets(mixture):
    return dict(collect_tuples(mixture.decisions(), "source", "target"))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = make_corpus(spark, make_source_documents(a=1, b=30, c=69))
    # With a 1,500-word budget, source a is capped at 20. Redistribution raises b to 987, above its cap of 600.
    mixture = Mixture(
        docs_df, round_robin_weights([5, 2, 1]), budget_share=1.5, max_passes=2
    )
    assert get_source_targets(mixture) == pytest.approx({"a": 20, "b": 600, "c": 880})
    assert Counter(
        source for (source,) in collect_tuples(mixture.documents(), "source")
    ) == {
        "a": 2,
        "b": 60,
        "c": 88,
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["B", "a", "￮", "😀", None]
    docs_df = make_corpus(
        spark, [(n, "word " * 30, source) for n, source in enumerate(sources)]
    )
    mixture = Mixture(docs_df, round_robin_weights([5, 2, 1]), budget_share=0.1)
    assert get_source_targets(mixture) == pytest.approx(
        dict(zip(sources, [5, 2, 1, 5, 2]))
    )


def test_budget_above_total_capacity_saturates_only_weighted_sources(spark):
    docs_df = make_corpus(spark, make_source_documents(a=2, b=3) + [(9, "one", None)])
    mixture = Mixture(
        docs_df, named_weights({"a": 1, None: 3}), budget_share=9, max_passes=3
    )
    assert get_source_targets(mixture) == {"a": 60, "b": 0, None: 3}


def test_threshold_samples_match_hash_order_and_are_nested(spark, like_a_cluster):
    rows = [(n, "w " * (n % 23), "hot" if n % 3 else f"s{n % 4}") for n in range(9000)]
    docs_df = make_corpus(spark, rows)
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 4)
    sorted_ids = [
        doc_id for (doc_id,) in collect_tuples(docs_df.orderBy(sampling_hash), "doc_id")
    ]

    previous_sampled_ids = set()
    for budget_share, input_df in [(0.1, docs_df), (0.2, docs_df.repartition(5))]:
        decisions = records(
            Mixture(
                input_df, round_robin_weights([3, 1, 1, 1]), budget_share
            ).decisions()
        )
        sampled_ids = {row["doc_id"] for row in decisions if row["copies"]}
        for source, target in {(row["source"], row["target"]) for row in decisions}:
            source_doc_ids = [
                doc_id for doc_id in sorted_ids if rows[doc_id][2] == source
            ]
            count = len(sampled_ids.intersection(source_doc_ids))
            abs_errors = [
                abs(s - round(target))
                for s in accumulate((n % 23 for n in source_doc_ids), initial=0)
            ]
            assert sampled_ids.issuperset(source_doc_ids[:count]) and abs_errors[
                count
            ] == min(abs_errors)
        assert sampled_ids > previous_sampled_ids
        previous_sampled_ids = sampled_ids


def test_edge_case_rows_are_sized_and_upsampled_with_columns_preserved(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    mixture = Mixture(docs_df, round_robin_weights([1]), budget_share=2, max_passes=2)
    decisions = collect_tuples(mixture.decisions(), "doc_id", "size", "copies")
    copies = [0 if source is None else 2 for _, _, source in EDGE_CASE_ROWS]
    assert_same_rows(
        decisions,
        [(r[0], len(split_words(r[1])), n) for r, n in zip(EDGE_CASE_ROWS, copies)],
    )
    assert mixture.documents().columns == docs_df.columns
    expected = [
        row for row, count in zip(collect_tuples(docs_df), copies) for _ in range(count)
    ]
    assert_same_rows(collect_tuples(mixture.documents()), expected)


def test_mixture_plan_has_no_sort_or_shuffle(spark):
    mixed_df = Mixture(
        make_corpus(spark, make_source_documents(a=9)), round_robin_weights([1]), 0.5
    ).documents()
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "partitioning" not in plan


def test_empty_corpus_produces_empty_mixture(spark):
    assert (
        Mixture(make_corpus(spark, []), round_robin_weights([1])).documents().count()
        == 0
    )
