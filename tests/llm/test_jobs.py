"""Integration tests for the built-in corpus jobs and the pipeline on the test datasets."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fanfare.llm import queries, queries_sql
from fanfare.llm.tokens import ID_TYPE
from fanfare.sources.storage import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    get_reference_token_ids,
    split_words,
)
from tests.support import assert_matches_sql, records, fetch_sql_records, collect_tuples


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def token_ids(folder):
    docs = fetch_sql_records("FROM documents ORDER BY doc_id", folder)
    return dict(
        zip(
            (doc["doc_id"] for doc in docs),
            get_reference_token_ids(doc["text"] for doc in docs),
        )
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE))


def documents(spark, rows):
    base_df = make_corpus(spark, rows).selectExpr(
        "doc_id",
        "text",
        "string(null) AS lang",
        "source",
        "bigint(length(text)) AS n_chars",
    )
    return add_conflicting_columns(base_df)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.texts_without_boilerplate, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
    ],
    ids=["exact", "near", "lines"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), sql, folder)


def test_token_files_contain_corpus_in_doc_id_order(spark, folder, token_ids):
    expected, start = [], 0
    for doc_id, ids in token_ids.items():
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(collect_tuples(queries.token_file_contents(spark, folder))) == expected
    )


def test_packed_piece_checksums_match_token_ids(spark, folder, token_ids):
    token_counts = Counter()
    for piece in records(queries.packed_pieces(spark, folder).orderBy("start")):
        ids, start = token_ids[piece["doc_id"]], token_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
        assert piece["ids_crc32"] == checksum(ids[start : start + piece["length"]])
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_source_mix_meets_every_target(spark, folder):
    rows = records(queries.source_mix(spark, folder))
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)
    total_words = sum(
        len(split_words(doc["text"]))
        for doc in fetch_sql_records("FROM documents", folder)
    )
    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        1.5 * total_words
    )
    for (_, size, target), source_rows in rows_by_source.items():
        assert size == sum(row["size"] for row in source_rows) and target <= 2 * size
        abs_error = abs(sum(row["taken"] for row in source_rows) - target)
        assert abs_error <= max(row["size"] for row in source_rows) / 2 + 1
    assert all(row["taken"] <= 2 * row["size"] for row in rows)


def test_all_archived_pages_round_trip(spark, folder):
    sizes_sql = "SELECT page_id, strlen(html) AS payload_bytes FROM pages ORDER BY 1"
    result_df = queries.archived_pages(spark, folder).select("page_id", "payload_bytes")
    assert records(result_df.orderBy("page_id")) == fetch_sql_records(sizes_sql, folder)


def test_vector_search_has_high_recall_against_brute_force(spark, data_dir):
    rows = fetch_sql_records("FROM embeddings ORDER BY vec_id", f"{data_dir}/sf0.1")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query], ids[n])
        for query in query_indices
        for n in np.argsort(-scores[query])[:20]
    }
    actual = collect_tuples(
        queries.nearest_embeddings(spark, f"{data_dir}/sf0.1"), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.toxicity_grades, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, data_dir, job, label
):
    dataset_dir = f"{data_dir}/sf0.1"
    labels_df = queries.read_table(spark, dataset_dir, "labels")
    held_out_df = job(spark, dataset_dir).filter("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy(label).agg(
        F.avg((F.col(label) == F.col("predicted")).cast("int"))
    )
    assert [recall > 0.88 for _, recall in recall_df.collect()] == [True, True]


def test_each_stage_transforms_data_and_preserves_schema(spark, folder):
    high_quality_sql = (
        "FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000"
    )
    article = " ".join(
        reversed(
            split_words(
                fetch_sql_records(f"{high_quality_sql} ORDER BY 1", folder)[0]["text"]
            )
        )
    )
    # Synthetic rows: a low-quality document, an article repeated across eight sources, and its near-duplicate.
    synthetic_rows = [
        (5000, article.upper().replace(" ", "!! "), "a"),
        (5020, f"{article} more", "a"),
    ]
    synthetic_rows += [(5001 + n, article, f"site {n}") for n in range(8)]
    docs_df = add_conflicting_columns(queries.read_table(spark, folder, "documents"))
    docs_df = docs_df.union(documents(spark, synthetic_rows + EDGE_CASE_ROWS))

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_outputs[name] = materialize(stage(spark, docs_df, folder))
        assert stage_outputs[name].dtypes == docs_df.dtypes
        docs_df = stage_outputs[name]
    assert {row[5:] for row in docs_df.collect()} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }

    def get_remaining_ids(stage_name):
        return sorted(
            row.doc_id
            for row in stage_outputs[stage_name].filter("doc_id >= 5000").collect()
        )

    assert get_remaining_ids("quality") == [*range(5001, 5009), 5020]
    assert get_remaining_ids("line_dedup") == [5001, 5020]
    assert get_remaining_ids("near_duplicates") == [5001]
    assert stage_outputs["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_outputs[name].collect())
        for name in ("near_duplicates", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    total_tokens = sum(
        map(len, get_reference_token_ids(row.text for row in docs_df.collect()))
    )
    packed_tokens, last_sequence_id = pieces_df.agg(
        F.sum("length"), F.max("sequence_id")
    ).first()
    assert (packed_tokens, last_sequence_id) == (
        total_tokens,
        (total_tokens - 1) // 1024,
    )


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
