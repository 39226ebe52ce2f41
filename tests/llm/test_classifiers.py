"""Tests for the toxicity and quality models on held-out texts.

All toxic and low-quality examples are synthetic.
"""

import random

import numpy as np
import pytest

from fanfare.llm import quality
from fanfare.llm.ordinal import SparseMatrix, fit_ordinal, fit_wide_ordinal
from fanfare.llm.quality import QualityModel
from fanfare.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)
from tests.support import records, collect_tuples


def make_labels(spark, rows):
    edge_case_labels = (
        [(None, 1), (900, None), (905, 0), (905, 0), (12345, 1)] if rows else []
    )
    return add_conflicting_columns(
        spark.createDataFrame([*rows, *edge_case_labels], "doc_id BIGINT, mark INT")
    )


def generate_toxic_text(number, grade):
    rng = random.Random(number)
    stems = (rng.choice(["Grum", "snarf"]) for _ in range(grade**2 * 2))
    toxic_words = [f"{stem}{rng.randrange(999)}!" for stem in stems]
    return " ".join([generate_text(number, rng.randrange(20, 200), 50), *toxic_words])


def junk(number):
    return generate_text(number, 80, 300, "word").upper().replace(" ", "!!! | ")


def test_regression_recovers_shared_weights_and_ordered_thresholds(caplog):
    rng = np.random.default_rng(0)
    dense = (rng.random((20_000, 3)) < 0.3) * 1.0
    grades = np.searchsorted(
        [0.5, 1.5, 3.0], dense @ [2.0, 0.0, 1.0] + rng.logistic(size=20_000)
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    weights, thresholds = fit_ordinal(features, grades, lasso=0, ridge=0)
    assert [*weights, *thresholds] == pytest.approx([2, 0, 1, 0.5, 1.5, 3], abs=0.08)
    assert not caplog.records


def test_fitting_feature_subsets_matches_full_fit():
    rng = np.random.default_rng(1)
    dense = (rng.random((2000, 900)) < 0.02) * 1.0
    grades = np.searchsorted(
        [4, 6], dense[:, ::4].sum(axis=1) + rng.logistic(size=2000)
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    full_fit_params = np.concatenate(
        fit_ordinal(features, grades, lasso=0.3, ridge=0.5)
    )
    wide_fit_params = np.concatenate(
        fit_wide_ordinal(features, grades, lasso=0.3, ridge=0.5)
    )
    assert wide_fit_params == pytest.approx(full_fit_params, abs=0.02)


@pytest.fixture(scope="module")
def rude_docs(spark):
    return make_corpus(
        spark,
        [(n, generate_toxic_text(n, n % 4), "a") for n in range(800)] + EDGE_CASE_ROWS,
    )


@pytest.fixture(scope="module")
def toxicity(spark, rude_docs):
    return ToxicityModel.fit(
        rude_docs, make_labels(spark, [(n, n % 4) for n in range(600)]), "mark"
    )


def test_toxicity_predicts_grades_for_held_out_texts(rude_docs, toxicity):
    rows = records(toxicity.grade(rude_docs.filter("doc_id BETWEEN 600 AND 799")))
    assert np.mean([row["grade"] == row["doc_id"] % 4 for row in rows]) > 0.9
    assert (
        np.mean([abs(row["expected_severity"] - row["doc_id"] % 4) for row in rows])
        < 0.15
    )
    assert all((row["score"] >= 0.5) == (row["doc_id"] % 4 > 0) for row in rows)


def test_toxicity_infers_severity_grades_from_binary_labels(spark, rude_docs):
    labels = make_labels(spark, [(n, min(n % 4, 1)) for n in range(600)])
    model = ToxicityModel.fit(rude_docs, labels, "mark", toxic_grades=3)
    predictions = model.grade(rude_docs.filter("doc_id BETWEEN 600 AND 799"))
    means = sorted(
        collect_tuples(
            predictions.groupBy(predictions.doc_id % 4).avg("expected_severity")
        )
    )
    assert len(model.thresholds) == 3
    assert [mean for _, mean in means] == pytest.approx([0, 1, 2, 3], abs=0.4)


def test_toxicity_learns_all_toxic_words_in_large_vocabulary(spark):
    # 400 synthetic toxic words, which expand to 2,800 terms including their stems.
    toxic_words = [f"{n % 400:03}grumble" if n < 2000 else "" for n in range(6000)]
    docs = make_corpus(
        spark,
        [
            (n, f"{generate_text(n, 20, 50)} {word}", "a")
            for n, word in enumerate(toxic_words)
        ],
    )
    labels = docs.selectExpr("doc_id", "int(doc_id < 2000) AS mark")
    predictions = ToxicityModel.fit(
        docs, labels.filter("doc_id BETWEEN 400 AND 5599"), "mark"
    ).grade(docs)
    assert sorted(collect_tuples(predictions.filter("grade > 0"), "doc_id")) == [
        (n,) for n in range(2000)
    ]


def test_toxicity_flags_toxic_suffix_but_not_edge_case_rows(spark, toxicity):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(0, 60_000, 50)} {generate_toxic_text(1, 3)}", "a"),
    ]
    predictions = collect_tuples(
        toxicity.grade(make_corpus(spark, rows)), "doc_id", "grade"
    )
    assert len(predictions) == len(rows) and [
        doc_id for doc_id, grade in predictions if grade
    ] == [1]
    assert toxicity.grade(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("marks", "expected"), [([], (0.0, 0, 0.0)), ([(1, 2)], (2.0, 2, 1.0))]
)
def test_toxicity_is_constant_with_fewer_than_two_grades(spark, marks, expected):
    docs = make_corpus(spark, [(1, "some words", "a"), (2, None, None)])
    predictions = ToxicityModel.fit(docs, make_labels(spark, marks), "mark").grade(docs)
    assert set(collect_tuples(predictions.drop("doc_id"))) == {expected}


@pytest.fixture(scope="module")
def mixed_docs(spark):
    rows = [
        (n, generate_text(n, 80, 300, "word") if n % 4 else junk(n), "a")
        for n in range(800)
    ]
    return make_corpus(spark, rows + EDGE_CASE_ROWS)


def test_quality_classifies_held_out_texts_and_scores_edge_case_rows(spark, mixed_docs):
    labels = make_labels(spark, [(n, min(n % 4, 1)) for n in range(600)])
    model = QualityModel.fit(mixed_docs, labels, "mark")
    assert model == QualityModel.fit(mixed_docs.repartition(5), labels, "mark")

    scores = collect_tuples(mixed_docs.select("doc_id", model.score().alias("score")))
    assert len(scores) == 800 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((dict(scores)[n] > 0.5) == (n % 4 > 0) for n in range(600, 800))
    assert dict(scores)[900] == dict(scores)[901]

    junk_with_clean_prefix = " ".join(
        [generate_text(1, 2000, 300, "word"), *map(junk, range(500))]
    )
    assert (
        make_corpus(spark, [(1, junk_with_clean_prefix, "a")])
        .filter(model.score() < 0.1)
        .count()
        == 1
    )
    assert make_corpus(spark, []).filter(model.score() > 0).count() == 0


def test_scores_are_calibrated_to_noisy_labels(spark, mixed_docs):
    rng = random.Random(0)
    labels = [(n, int(rng.random() < (0.85 if n % 4 else 0.1))) for n in range(600)]
    model = QualityModel.fit(mixed_docs, make_labels(spark, labels), "mark")
    scores = dict(
        collect_tuples(mixed_docs.select("doc_id", model.score().alias("score")))
    )
    positive_scores, negative_scores = (
        [scores[n] for n in range(600, 800) if (n % 4 > 0) == label] for label in (1, 0)
    )
    assert np.mean(positive_scores + negative_scores) == pytest.approx(
        np.mean([label for _, label in labels]), abs=0.1
    )
    assert np.mean(negative_scores) < 0.4 and 0.7 < np.mean(positive_scores) < 0.95


def test_sample_respects_document_and_character_limits(spark, mixed_docs):
    labels = make_labels(spark, [(n, n % 2) for n in range(800)])
    assert (
        45
        <= len(quality._collect_sample(mixed_docs, labels, "mark", 50, 10**9)[0])
        <= 50
    )
    texts, _ = quality._collect_sample(mixed_docs, labels, "mark", 800, 50_000)
    assert 45_000 < sum(map(len, texts)) <= 50_000


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_uses_smoothed_prior_with_fewer_than_two_classes(
    spark, marks, expected
):
    docs = make_corpus(spark, [(1, "some words", "a"), (2, None, None)])
    score = (
        QualityModel.fit(docs, make_labels(spark, marks), "mark").score().alias("score")
    )
    assert collect_tuples(docs.select(score)) == [(pytest.approx(expected),)] * 2


def test_models_fit_on_two_minimal_examples(spark):
    docs = make_corpus(spark, [(1, "a", "a"), (2, None, "a")])
    labels = make_labels(spark, [(1, 1), (2, 0)])
    assert (
        docs.filter(
            QualityModel.fit(docs, labels, "mark").score().between(0, 1)
        ).count()
        == 2
    )
    assert (
        ToxicityModel.fit(docs, labels, "mark", toxic_grades=3).grade(docs).count() == 2
    )
