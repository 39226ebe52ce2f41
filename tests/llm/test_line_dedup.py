"""Test boilerplate removal against exact distinct site counts."""

import hashlib

from fanfare.llm.line_dedup import (
    BoilerplateRule,
    find_boilerplate_lines,
    drop_boilerplate,
    strip_boilerplate,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, records, collect_tuples

PAGES = [
    (1, "Accept cookies\nfirst story\n\nOur motto", "a"),
    (2, "second story\r\n  Accept cookies\t\r\n\nOur motto\n", "b"),
    (3, "Accept cookies\nAccept cookies", None),
    (4, "accept cookies\n\nOur motto", "a"),
    (5, "Our motto", "a"),
]


def test_strips_only_lines_meeting_min_sites(spark):
    result_df = strip_boilerplate(
        make_corpus(spark, PAGES), BoilerplateRule(min_sites=3)
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, "first story\n\nOur motto", 4, [0]),
        (2, "second story\r\n\nOur motto\n", 5, [1]),
        (3, "", 2, [0, 1]),
        (4, "accept cookies\n\nOur motto", 3, []),
        (5, "Our motto", 1, []),
    ]


def test_keep_first_preserves_first_document_and_drops_emptied_documents(spark):
    docs_df = make_corpus(spark, PAGES)
    cleaned_df = drop_boilerplate(
        docs_df, BoilerplateRule(min_sites=3, keep_first=True)
    )
    assert sorted(collect_tuples(cleaned_df, "doc_id", "text", "source")) == [
        PAGES[0],
        (2, "second story\r\n\nOur motto\n", "b"),
        *PAGES[3:],
    ]


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(
    spark, like_a_cluster
):
    site_counts = [3, *range(180, 221), 900]
    rows = [
        (
            site,
            "\n".join(f"on {count} sites" for count in site_counts if site < count),
            f"s{site}",
        )
        for site in range(900)
    ]
    actual = records(
        find_boilerplate_lines(
            make_corpus(spark, rows * 2), BoilerplateRule(200, sketch_bits=6)
        )
    )
    count_by_hash = {
        hashlib.md5(f"on {count} sites".encode()).digest(): count
        for count in site_counts
    }
    assert sorted(count_by_hash[row["line_hash"]] for row in actual) == [
        *range(200, 221),
        900,
    ]
    for row in actual:
        count = count_by_hash[row["line_hash"]]
        assert row["is_exact"] == (count < 900) and (
            count == 900 or row["sites"] == count
        )


def test_drop_handles_edge_case_rows_and_preserves_columns(spark):
    rows_with_footer = [
        (doc_id, text and f"{text}\nfooter", source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    docs_df = make_corpus(spark, rows_with_footer)
    cleaned_df = drop_boilerplate(docs_df, BoilerplateRule(min_sites=4))
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(cleaned_df),
        collect_tuples(make_corpus(spark, EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[3:])),
    )


def test_strips_all_boilerplate_from_very_long_document(spark):
    lines = [f"line {number}" for number in range(50_000)]
    rows = [(1, "\nmenu\n".join(lines), "a"), (2, "menu", "b"), (3, None, "c")]
    result_df = strip_boilerplate(
        make_corpus(spark, rows), BoilerplateRule(min_sites=2)
    )
    assert sorted(collect_tuples(result_df, "doc_id", "text", "n_lines")) == [
        (1, "\n".join(lines), 99_999),
        (2, "", 1),
        (3, None, 0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert strip_boilerplate(make_corpus(spark, [])).count() == 0
