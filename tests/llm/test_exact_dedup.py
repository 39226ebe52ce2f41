"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fanfare.llm import exact_dedup
from fanfare.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, min_doc_id
from tests.support import assert_same_rows, collect_tuples

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n b",
    " a b",
    "a b\n",
    "a b ",
    "A b",
    "a b",
    "a\x1cb",
]


def expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min_doc_id(ids)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(keep_id), digest


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 2), (11, 2), (11, 4)])
def test_groups_are_independent_of_partitioning_and_fan_in(
    spark, like_a_cluster, partitions, fan_in
):
    rows = [(9000 - n, f"text {n % 700}" if n % 3 else "hot", "a") for n in range(3000)]
    rows += [
        (n, text, "a") for n, text in enumerate(WHITESPACE_VARIANTS)
    ] + EDGE_CASE_ROWS
    result_df = find_exact_duplicates(make_corpus(spark, rows, partitions), fan_in)
    assert_same_rows(collect_tuples(result_df), expected_rows(rows))


def test_drop_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduped_df),
        [collect_tuples(docs_df)[i] for i in (0, 2, 5, 6, 7, 9, 10, 11)],
    )


def test_sha256_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("ab" * 32))
    docs_df = make_corpus(spark, [(1, "one", "a"), (2, "two", "a"), (3, "one", "a")])
    assert sorted(
        collect_tuples(find_exact_duplicates(docs_df), "doc_id", "keep_id")
    ) == [(1, 1), (2, 2), (3, 1)]


def test_text_comparison_raises_on_fingerprint_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_fingerprint", lambda _: F.expr("struct(x'AB' AS digest)")
    )
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(make_corpus(spark, [(1, "one", "a"), (2, "two", "a")]))


def test_text_comparison_skips_broadcast_hint_when_broadcasts_are_disabled(
    spark, like_a_cluster
):
    with patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy:
        result_df = find_exact_duplicates(make_corpus(spark, EDGE_CASE_ROWS))
    broadcast_spy.assert_not_called()
    assert_same_rows(collect_tuples(result_df), expected_rows(EDGE_CASE_ROWS))


def test_empty_corpus_has_no_groups(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).count() == 0
