"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(features . weights - threshold k).

All thresholds share one weight vector. With two grades this reduces to logistic regression.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_MAX_STEPS = 5000
_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 20

# These two batch sizes control the work done at a time and do not affect the fitted model.
_COLUMNS_PER_PASS = 256
_CELLS_PER_PART = 2**20


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def parts(self) -> Iterator[SparseMatrix]:
        """Yield matrices that sum to this one, each with a bounded number of stored entries."""
        for start in range(0, len(self.values), _CELLS_PER_PART):
            part = slice(start, start + _CELLS_PER_PART)
            yield SparseMatrix(
                self.rows[part], self.columns[part], self.values[part], self.shape
            )

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return the submatrix of the columns selected by `column_mask`."""
        indices = np.flatnonzero(column_mask[self.columns])
        columns = np.cumsum(column_mask)[self.columns[indices]] - 1
        rows = self.rows[indices].astype(np.int64)
        values = self.values[indices].astype(float)
        return SparseMatrix(
            rows, columns, values, (self.shape[0], int(column_mask.sum()))
        )


def fit_ordinal(
    features: SparseMatrix,
    grades: np.ndarray,
    lasso: float,
    ridge: float,
    initial_params: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by penalised maximum likelihood.

    `grades` must contain every integer from 0 to its maximum. `initial_params` is an optional warm
    start, with the weights followed by the thresholds.
    """
    n_features = features.shape[1]
    counts = np.bincount(grades)
    transposed = features.transposed()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        thresholds = params[n_features:]
        gaps = np.diff(thresholds)
        if (gaps <= 0).any():
            return np.inf, params
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        latent = features.times(weights)
        # P(grade) = P(above lower cutpoint) * P(below upper cutpoint) * (1 - exp(-cutpoint gap)).
        lower_loss = np.logaddexp(0, cutpoints[grades] - latent)
        upper_loss = np.logaddexp(0, latent - cutpoints[grades + 1])
        loss = (
            lower_loss.sum()
            + upper_loss.sum()
            - counts[1:-1] @ np.log(-np.expm1(-gaps))
        )
        lower_grad = -np.expm1(-lower_loss)
        upper_grad = -np.expm1(-upper_loss)
        gap_grad = np.pad(counts[1:-1] * np.exp(-gaps) / -np.expm1(-gaps), 1)
        threshold_grad = (
            np.bincount(grades, lower_grad)[1:]
            - np.bincount(grades, upper_grad)[:-1]
            + np.diff(gap_grad)
        )
        return (
            loss + lasso * weights.sum() + ridge / 2 * weights @ weights,
            np.concatenate(
                [
                    transposed.times(upper_grad - lower_grad) + lasso + ridge * weights,
                    threshold_grad,
                ]
            ),
        )

    if len(counts) < 2:
        return np.zeros(n_features), np.zeros(0)
    cum_counts = np.cumsum(counts)[:-1]
    if initial_params is None:
        initial_params = np.concatenate(
            [np.zeros(n_features), np.log(cum_counts / (len(grades) - cum_counts))]
        )
    sq_norms = np.bincount(features.columns, features.values**2, n_features)
    curvature = np.concatenate([sq_norms + 1, np.full(len(cum_counts), len(grades))])
    params = _minimise(objective, initial_params, curvature, bounded=n_features)
    return params[:n_features], params[n_features:]


def fit_wide_ordinal(
    features: SparseMatrix, grades: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the same optimum as `fit_ordinal`, faster for many features with mostly zero weights.

    Uses an active-set method: each pass fits the active columns plus those that would reduce the
    loss most, until no remaining column would reduce it.
    """
    weights = np.zeros(features.shape[1])
    _, thresholds = fit_ordinal(features.only(weights > 0), grades, lasso, ridge)
    sq_norms = sum(
        np.bincount(p.columns, p.values**2, len(weights)) for p in features.parts()
    )
    while len(thresholds):
        is_active = weights > 0
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        latent = features.only(is_active).times(weights[is_active])
        residuals = (
            sum(np.tanh((latent - cutpoints[grades + side]) / 2) for side in (0, 1)) / 2
        )
        gradient = lasso + sum(
            part.transposed().times(residuals) for part in features.parts()
        )
        gains = np.where(is_active, 0, -gradient / np.sqrt(sq_norms + 1))
        # Require a gain above the solver tolerance so that every pass makes progress.
        candidates = np.flatnonzero(gains > 2 * _TOLERANCE)
        if not len(candidates):
            break
        ranked_candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        is_active[ranked_candidates[: max(_COLUMNS_PER_PASS, is_active.sum())]] = True
        submatrix = features.only(is_active)
        warm_start = np.append(weights[is_active], thresholds)
        weights[is_active], thresholds = fit_ordinal(
            submatrix, grades, lasso, ridge, warm_start
        )
    return weights, thresholds


def _minimise(
    objective: Callable, params: np.ndarray, curvature: np.ndarray, bounded: int
) -> np.ndarray:
    """Minimise with projected L-BFGS, keeping the first `bounded` coordinates non-negative."""
    lower_bounds = np.where(np.arange(len(params)) < bounded, 0, -np.inf)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        is_free = (params > lower_bounds) | (gradient < 0)
        if np.abs(is_free * gradient / np.sqrt(curvature)).max() < _TOLERANCE:
            return params
        direction = _compute_search_direction(gradient, curvature, history, is_free)
        for n_backtracks in count():
            next_params = np.maximum(params + direction / 2**n_backtracks, lower_bounds)
            next_loss, next_gradient = objective(next_params)
            if next_loss <= loss + 1e-4 * min(gradient @ (next_params - params), 0):
                break
        history.append((next_params - params, next_gradient - gradient))
        params = next_params
        loss = next_loss
        gradient = next_gradient
    logging.getLogger(__name__).warning(
        "the regression stopped before it had converged"
    )
    return params


def _compute_search_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: deque, is_free: np.ndarray
) -> np.ndarray:
    """Compute the quasi-Newton direction for the free coordinates using the two-loop recursion."""
    pairs = ((step * is_free, grad_diff * is_free) for step, grad_diff in history)
    valid_pairs = [
        (step, grad_diff) for step, grad_diff in pairs if step @ grad_diff > 1e-12
    ]
    direction, alphas = -gradient * is_free, []
    for step, grad_diff in reversed(valid_pairs):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= curvature
    for step, grad_diff in valid_pairs[-1:]:
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
    for step, grad_diff in valid_pairs:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
