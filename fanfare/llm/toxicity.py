"""Toxicity grading by ordinal regression on sparse counts of words and word stems.

The vocabulary is learned from the labels, so there is no per-language word list to maintain. Terms
can only increase the severity, and document length can only decrease it, because longer texts are
more likely to contain a flagged word in a harmless context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.llm.corpus import slice_batches, sample_labelled_documents
from fanfare.llm.ordinal import SparseMatrix, fit_wide_ordinal
from fanfare.operators.skew import repartition_small_input
from fanfare.sources.storage import materialize, scratch_scope

_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40
_MIN_TOXIC_DOCUMENTS = 3
_LASSO, _RIDGE = 0.3, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model for text toxicity.

    `terms` holds whole words and stems (suffixed with `-`). The last entry of `weights` is for the
    length feature. The ascending `thresholds` separate the `grades`; the first grade is non-toxic.
    """

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        toxic_grades: int | None = None,
        max_rows: int = 20_000,
    ) -> ToxicityModel:
        """Fit on at most `max_rows` documents, using column `label` as the grade (0 is non-toxic).

        For binary labels, `toxic_grades` splits the toxic documents into that many quantile bins,
        using the term weights from an initial fit. With fewer than two distinct labels, the model
        always predicts the only grade observed, or 0 if there is none.

        A term is a candidate feature if it occurs in at least three toxic documents and is
        overrepresented in toxic documents. The vocabulary size is unbounded.
        """
        with scratch_scope():
            sample_df = materialize(
                sample_labelled_documents(docs, labels, label, max_rows)
            )
            terms = _select_toxic_terms(sample_df)
            features, targets = _collect_training_matrix(sample_df, terms)
        if toxic_grades:
            targets = _split_into_grades(features, targets > 0, toxic_grades)
        grades, ranks = np.unique(targets, return_inverse=True)
        weights, thresholds = fit_wide_ordinal(features, ranks, _LASSO, _RIDGE)
        selected = np.flatnonzero(weights[:-1])
        grades = grades if len(grades) else np.zeros(1, int)
        return cls(
            [terms[i] for i in selected], weights[[*selected, -1]], thresholds, grades
        )

    def grade(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `expected_severity`, median `grade` and `score` (P(grade > 0)) per row.

        Predictions depend only on the full text, so duplicate rows and null ids are graded as
        usual. A null or empty text has no terms and gets the model's base rate.
        """
        terms, weights = self.terms, self.weights

        def predict_latent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                latent = _extract_features(batch["text"], terms).times(weights)
                yield pa.record_batch({"doc_id": batch["doc_id"], "latent": latent})

        texts_df = repartition_small_input(
            docs.select(F.col("doc_id").cast("bigint"), "text")
        )
        latent_df = texts_df.mapInArrow(predict_latent, "doc_id BIGINT, latent DOUBLE")
        margins = (
            F.col("latent") - threshold for threshold in self.thresholds.tolist()
        )
        exceedance_probs = [1 / (1 + F.exp(-margin)) for margin in margins]
        exceedance_flags = [(prob >= 0.5).cast("int") for prob in exceedance_probs]
        return latent_df.select(
            "doc_id",
            _expected_value(self.grades, exceedance_probs).alias("expected_severity"),
            _expected_value(self.grades, exceedance_flags).cast("int").alias("grade"),
            _expected_value(self.grades > 0, exceedance_probs).alias("score"),
        )


def _expected_value(values: np.ndarray, probs: list[Column]) -> Column:
    """Return the expectation of per-grade `values`, given the `probs` of exceeding each threshold."""
    base, *deltas = np.diff(values.astype(float), prepend=0).tolist()
    return sum(
        (delta * prob for delta, prob in zip(deltas, probs) if delta), F.lit(base)
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts into a lower-case vocabulary and each token's vocabulary and document index."""
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = chunks.flatten().dictionary_encode()
    # Regex splitting is slow, so only split the distinct chunks on punctuation.
    chunk_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM\pN]+"
    )
    vocabulary = chunk_words.flatten()
    chunk_word_ids = pa.ListArray.from_arrays(
        chunk_words.offsets, np.arange(len(vocabulary))
    )
    tokens = chunk_word_ids.take(encoded_chunks.indices)
    doc_indices = (
        pc.list_parent_indices(chunks).take(pc.list_parent_indices(tokens)).to_numpy()
    )
    word_ids = tokens.flatten().to_numpy()
    is_nonempty = pc.binary_length(vocabulary).to_numpy()[word_ids] > 0
    return vocabulary, word_ids[is_nonempty], doc_indices[is_nonempty]


def _iter_term_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words (null if too long), then their stems by length (null if too short)."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.less_equal(lengths, _MAX_TERM_LENGTH), words, None)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "-")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_terms(
    term_ids: pa.Array, word_ids: np.ndarray, doc_indices: np.ndarray
) -> list[np.ndarray]:
    """Return document indices, term ids and counts. `term_ids` maps each word to a term or null."""
    token_terms = term_ids.fill_null(-1).to_numpy()[word_ids]
    matched = np.flatnonzero(token_terms >= 0)
    pairs, counts = np.unique(
        doc_indices[matched] << 32 | token_terms[matched], return_counts=True
    )
    return [pairs >> 32, pairs & 0xFFFFFFFF, counts]


def _extract_features(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    """Build a document-term matrix of log-scaled counts, with a length penalty as the last column."""
    vocabulary, word_ids, doc_indices = _words(texts)
    term_array = pa.array(terms, vocabulary.type)
    triplets = (
        _count_terms(pc.index_in(form, term_array), word_ids, doc_indices)
        for form in _iter_term_forms(vocabulary)
    )
    rows, columns, counts = map(np.concatenate, zip(*triplets))
    length_penalty = -np.log1p(np.bincount(doc_indices, minlength=len(texts)) / 200)
    return SparseMatrix(
        np.append(rows, np.arange(len(texts))),
        np.append(columns, np.full(len(texts), len(terms))),
        np.append(np.log1p(counts), length_penalty),
        (len(texts), len(terms) + 1),
    )


def _select_toxic_terms(sample_df: DataFrame) -> list[str]:
    """Select terms that are overrepresented in toxic documents and meet the minimum support."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vocabulary, word_ids, doc_indices = _words(batch["text"])
            is_toxic = batch["label"].to_numpy() > 0
            for form in map(pc.dictionary_encode, _iter_term_forms(vocabulary)):
                rows, term_ids, _ = _count_terms(form.indices, word_ids, doc_indices)
                doc_freq = np.bincount(term_ids, minlength=len(form.dictionary))
                toxic_freq = np.bincount(
                    term_ids[is_toxic[rows]], minlength=len(doc_freq)
                )
                yield pa.record_batch(
                    {"term": form.dictionary, "seen": doc_freq, "toxic": toxic_freq}
                )

    base_rate = sample_df.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0] or 0.0
    excess = F.col("toxic") - base_rate * F.col("seen")
    toxic_terms_df = (
        sample_df.mapInArrow(count_documents, "term STRING, seen BIGINT, toxic BIGINT")
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (excess > 0))
    )
    return sorted(toxic_terms_df.select("term").toArrow()["term"].to_pylist())


def _collect_training_matrix(
    sample_df: DataFrame, terms: list[str]
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and labels to the driver. The raw text stays on the executors."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = _extract_features(batch["text"], terms)
            order = np.lexsort((matrix.columns, matrix.rows))
            row_offsets = np.searchsorted(matrix.rows[order], np.arange(len(batch) + 1))
            arrays = matrix.columns[order].astype(np.int32), matrix.values[
                order
            ].astype(np.float32)
            list_arrays = [
                pa.ListArray.from_arrays(row_offsets, array) for array in arrays
            ]
            yield pa.record_batch(
                [batch["lot"], batch["label"], *list_arrays], column_names
            )

    column_names = ["lot", "label", "terms", "values"]
    schema = "lot BIGINT, label INT, terms ARRAY<INT>, values ARRAY<FLOAT>"
    table = sample_df.mapInArrow(featurise, schema).toArrow().sort_by("lot")
    pa.default_memory_pool().release_unused()
    terms_per_row = pc.list_value_length(table["terms"]).to_numpy()
    rows = np.repeat(np.arange(len(table), dtype=np.int32), terms_per_row)
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "values")
    )
    features = SparseMatrix(rows, columns, values, (len(table), len(terms) + 1))
    return features, table["label"].to_numpy()


def _split_into_grades(
    features: SparseMatrix, is_toxic: np.ndarray, num_grades: int
) -> np.ndarray:
    if is_toxic.all() or not is_toxic.any():
        return is_toxic.astype(int)
    weights, _ = fit_wide_ordinal(features, is_toxic.astype(int), _LASSO, _RIDGE)
    severity = features.only(weights > 0).times(weights[weights > 0])
    bin_edges = np.quantile(severity[is_toxic], np.arange(1, num_grades) / num_grades)
    return is_toxic * (1 + np.searchsorted(bin_edges, severity))
