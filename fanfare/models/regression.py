"""Linear and logistic regression with fitted models returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light L2 regularization stabilizes the fit under collinearity or perfect separation.
_REG_PARAM = 1e-3
# Floating-point sums vary slightly with row order. Rounding the weights keeps predictions
# reproducible across runs.
_WEIGHT_DIGITS = 6


def fit_least_squares(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> tuple[list[float], int]:
    """Fit ordinary least squares and return the weights (intercept last) and the row count.

    Aggregates the normal equations in one pass. If singular, returns the minimum-norm solution.
    """
    terms = [F.col(name).cast("double") for name in feature_cols] + [
        F.lit(1.0),
        F.col(label_col),
    ]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    count, *sums = train_df.agg(
        F.count("*"), *(F.sum(terms[i] * terms[j]) for i, j in index_pairs)
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total or 0.0
    weights = np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-13)[
        0
    ]
    return weights.tolist(), count


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression for `label`, or return a smoothed rate if a class is absent."""
    count, positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    return 1 / (1 + F.exp(-_fit_glm(train_df, feature_cols, label, "binomial")))


def fit_expected_value(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a linear regression for `label`. Return its value if constant, or 0 for empty input."""
    low, high = train_df.agg(F.min(label), F.max(label)).first()
    return (
        F.lit(float(low or 0))
        if low == high
        else _fit_glm(train_df, feature_cols, label, "gaussian")
    )


def _fit_glm(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, family: str
) -> Column:
    assembled = train_df.select(
        array_to_vector(F.array(*feature_cols).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family=family, regParam=_REG_PARAM).fit(
        assembled
    )
    intercept, *weights = (
        round(float(w), _WEIGHT_DIGITS) for w in (model.intercept, *model.coefficients)
    )
    return sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )
