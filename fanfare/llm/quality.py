"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good documents and one on bad documents. The bytes saved by the good
dictionary over the bad one, per byte of text, are calibrated to the probability of a good label.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.llm.corpus import sample_labelled_documents
from fanfare.llm.ordinal import SparseMatrix, fit_ordinal
from fanfare.sources.storage import materialize, scratch_scope

# Compress in fixed-size windows, since a long text would otherwise act as its own dictionary.
_WINDOW_BYTES = 1024
_LEVEL = 3
_FOLDS = 4

# Feature scale for the savings, as a fraction of text size. Larger savings are damped by asinh.
_SAVING_UNIT = 0.03
_CALIBRATION_RIDGE = 0.02

# Very short texts barely compress, so their savings are mostly noise. This many bytes are added to
# every text length as smoothing, and calibration learns a weight for their fraction of the total.
_UNSEEN_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries, with the logistic calibration's `weights` and `threshold`."""

    good: bytes
    bad: bytes
    weights: tuple[float, float]
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 8000,
        max_bytes: int = 32 * 1024 * 1024,
        dictionary_bytes: int = 64 * 1024,
    ) -> QualityModel:
        """Fit the model on documents whose `label_col` is 1 for good and 0 for bad.

        The sample has at most `max_rows` documents and `max_bytes` of text. Calibration uses
        out-of-fold features. If either class is missing, every text is scored as the smoothed
        fraction of good labels, which is 0.5 when there are no labels.
        """
        texts, is_good = _collect_sample(docs, labels, label_col, max_rows, max_bytes)
        pa.default_memory_pool().release_unused()
        if is_good.all() or not is_good.any():
            odds = (1 + is_good.sum()) / (1 + (~is_good).sum())
            return cls(b"", b"", (0.0, 0.0), -float(np.log(odds)))
        features = np.zeros((len(texts), 2))
        for fold in range(_FOLDS):
            held_out = np.arange(len(texts)) % _FOLDS == fold
            dictionaries = _build_dictionaries(
                texts[~held_out], is_good[~held_out], dictionary_bytes
            )
            features[held_out] = _compute_features(texts[held_out], *dictionaries)
        matrix = SparseMatrix(
            *np.nonzero(features), features[features != 0], features.shape
        )
        weights, (threshold,) = fit_ordinal(
            matrix, is_good.astype(int), 0, _CALIBRATION_RIDGE
        )
        good_dict, bad_dict = _build_dictionaries(texts, is_good, dictionary_bytes)
        return cls(good_dict, bad_dict, tuple(weights.tolist()), float(threshold))

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the text is good.

        The score depends only on the full text, so identical texts get identical scores. A null or
        empty text has zero savings and scores the same as a long text with zero savings.
        """
        good_dict = self.good
        bad_dict = self.bad
        weights = self.weights

        @F.arrow_udf("double")
        def compute_raw_scores(texts: pa.Array) -> pa.Array:
            contents = (
                content.as_py() or b"" for content in texts.cast(pa.large_binary())
            )
            return pa.array(
                (_compute_features(contents, good_dict, bad_dict) * weights).sum(axis=1)
            )

        return 1 / (1 + F.exp(self.threshold - compute_raw_scores(text_col)))


def _collect_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    with scratch_scope():
        size = F.octet_length("text")
        # Exclude very large texts so that no single one dominates the byte budget.
        sample = sample_labelled_documents(docs, labels, label_col, max_rows).filter(
            size <= max_bytes // 16
        )
        sample = materialize(sample)
        sizes = sorted(sample.select("lot", size).collect())
        totals = accumulate(length for _, length in sizes)
        selected_keys = [
            key for (key, _), total in zip(sizes, totals) if total <= max_bytes
        ]
        rows = (
            sample.filter(F.col("lot") <= max(selected_keys, default=0))
            .toArrow()
            .sort_by("lot")
        )
    return rows["text"].cast(pa.large_binary()).to_numpy(), rows["label"].to_numpy() > 0


def _build_dictionaries(
    texts: np.ndarray, is_good: np.ndarray, size: int
) -> tuple[bytes, bytes]:
    """Train a dictionary per class on its distinct lines, dropping shared lines as boilerplate."""
    good_lines, bad_lines = (
        dict.fromkeys(line for text in texts[mask] for line in text.split(b"\n"))
        for mask in (is_good, ~is_good)
    )
    return (
        _train_dictionary([line for line in good_lines if line not in bad_lines], size),
        _train_dictionary([line for line in bad_lines if line not in good_lines], size),
    )


def _train_dictionary(lines: Sequence[bytes], size: int) -> bytes:
    content = b"\n".join(lines)
    if len(content) <= max(size, 16 * _WINDOW_BYTES):
        return content
    return zstandard.train_dictionary(
        size, _split_into_windows(content), k=200, d=6, level=_LEVEL
    ).as_bytes()


def _split_into_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + _WINDOW_BYTES]
        for start in range(0, len(text), _WINDOW_BYTES)
    ]


def _compute_features(
    texts: Iterable[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return each text's scaled savings under the good dictionary and its smoothing fraction."""
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(content), write_dict_id=False
        ).compress
        for content in (good_dict, bad_dict)
    )

    def extract_features(text: bytes) -> tuple[float, float]:
        saved_bytes = sum(
            len(compress_bad(part)) - len(compress_good(part))
            for part in _split_into_windows(text)
        )
        size = len(text) + _UNSEEN_BYTES
        return math.asinh(saved_bytes / size / _SAVING_UNIT), (
            _UNSEEN_BYTES / size if text else 0.0
        )

    return np.array(list(map(extract_features, texts))).reshape(-1, 2)
