"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fanfare.llm import jaccard, shingles
from fanfare.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    min_doc_id,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingle_set(text, shingle_size):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def all_links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def expected_components(rows, config):
    sets = [build_shingle_set(row[1], config.shingle_words) for row in rows]
    labels = list(range(len(rows)))
    for i, j in all_links(sets, config.ratio):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        (
            row[0],
            len(shingle_set),
            min_doc_id(
                r[0] for r, other_label in zip(rows, labels) if other_label == label
            ),
        )
        for row, shingle_set, label in zip(rows, sets, labels)
    ]


def generate_near_duplicates(seed, num_groups, group_size):
    """Generate near-duplicate rows by applying successive random edits to texts with a common prefix."""
    rng, texts = random.Random(seed), []
    for group_id in range(num_groups):
        variants = [
            split_words(
                f"{generate_text(0, 40)} {generate_text(group_id + 10, rng.randrange(3, 80))}"
            )
        ]
        while len(variants) < group_size:
            words = list(rng.choice(variants))
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(6)] = split_words(
                generate_text(len(texts) + position, 2)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÄ \t\n\x0b\x1c ", max_size=30), min_size=1))
def test_shingle_encoding_preserves_intersection_sizes(texts):
    encoded_sets = list(
        map(set, shingles.compute_shingle_sets(pa.array(texts, pa.string()), 3))
    )
    sets = [build_shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in encoded_sets for b in encoded_sets] == [
        len(a & b) for a in sets for b in sets
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1), st.integers(1, 10)
)
def test_bitmap_filter_has_no_false_negatives(sets, threshold_tenths):
    sets, threshold, labels = (
        sorted(sets, key=len),
        Fraction(threshold_tenths, 10),
        np.arange(len(sets)),
    )
    colliding_sets = [np.array(sorted(shingle_set)) * 16 for shingle_set in sets]
    pairs = shingles.find_similar_pairs(
        colliding_sets, labels, labels, threshold, merge_groups=False
    )
    assert [(i, j) for i, j, _ in pairs] == all_links(sets, threshold)
    bitmaps = list(map(shingles.bitmap, colliding_sets))
    groups = list(
        map(
            set,
            shingles.find_candidate_groups(list(map(len, sets)), bitmaps, threshold),
        )
    )
    assert all(
        any(map(set(link).issubset, groups)) for link in all_links(sets, threshold)
    )


def test_bitmap_filter_skips_intersection_of_unrelated_sets(monkeypatch):
    sets = shingles.compute_shingle_sets(
        pa.array([generate_text(seed, 200) for seed in range(50)]), 5
    )
    monkeypatch.setattr(shingles, "_overlap", lambda *_: pytest.fail("intersected"))
    assert not list(
        shingles.find_similar_pairs(
            sets, np.arange(50), np.arange(50), Fraction(4, 5), False
        )
    )


@pytest.mark.parametrize("chunk_sets", [1, 128])
def test_components_match_brute_force(spark, like_a_cluster, chunk_sets):
    rows = generate_near_duplicates(1, 6, 40) + EDGE_CASE_ROWS
    config = SimilarityConfig(4, 0.85, chunk_sets)
    components_df = JaccardJoin(make_corpus(spark, rows), config).components()
    assert_same_rows(collect_tuples(components_df), expected_components(rows, config))


def test_pairs_membership_and_link_counts_match_brute_force(spark):
    rows = generate_near_duplicates(2, 3, 30)
    rows += [(len(rows), rows[0][1].upper(), "b"), (len(rows) + 1, None, None)]
    join = JaccardJoin(make_corpus(spark, rows), SimilarityConfig(chunk_sets=1))
    sets = [build_shingle_set(row[1], 5) for row in rows]
    links = all_links(sets, Fraction(4, 5))
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]

    assert_same_rows(
        collect_tuples(join.membership()),
        zip(range(len(rows)), map(len, sets), canonical_ids),
    )
    assert_same_rows(
        collect_tuples(join.pairs()),
        [
            (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
            for i, j in links
            if (i, j) == (canonical_ids[i], canonical_ids[j])
        ],
    )
    expected_counts = [
        (i, canonical_ids[i], sum(i in link for link in links))
        for i in range(len(rows))
    ]
    assert_same_rows(collect_tuples(join.link_counts()), expected_counts)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (doc_id, " ".join(f"{prefix}{n}" for n in range(num_words)), "a")
        for doc_id, (prefix, num_words) in enumerate(
            [("x", 100), ("x", 85), ("y", 100), ("y", 84)]
        )
    ]
    components_df = JaccardJoin(
        make_corpus(spark, rows), SimilarityConfig(1, 0.85)
    ).components()
    assert sorted(collect_tuples(components_df)) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_large_near_duplicate_group_is_connected_without_pairing_chunks(
    spark, monkeypatch
):
    rows = [
        (doc_id, f"{generate_text(0, 60)} tail{doc_id}", "a") for doc_id in range(3000)
    ]
    monkeypatch.setattr(
        jaccard, "paired_tiles", lambda _: pytest.fail("all pairs were formed")
    )
    components_df = JaccardJoin(make_corpus(spark, rows)).components()
    assert collect_tuples(components_df.groupBy("component_id").count()) == [(0, 3000)]


def test_drop_keeps_one_row_per_component_and_preserves_columns(spark, like_a_cluster):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    # Expect two shuffles: one for the documents and one for the keys to drop.
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduped_df),
        [collect_tuples(docs_df)[i] for i in (0, 1, 2, 4, 5, 6, 7, 9, 11)],
    )


def test_empty_corpus_has_no_components(spark):
    assert JaccardJoin(make_corpus(spark, [])).components().count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
