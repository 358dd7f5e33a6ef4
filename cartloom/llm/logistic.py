"""Sparse logistic regression over binary term features and a few dense features.

Term weights are constrained to be non-negative, so padding a text with benign words cannot mask its other
terms. Most weights are exactly 0, which keeps the model small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartloom.llm import arrays

_SWEEPS = 12
_NEW_TERMS_PER_SWEEP = 200
_TERM_L2_PENALTY = 0.02
_DENSE_L2_PENALTY = 1.0
_MAX_STEP_SIZE = 2.0
_MIN_LIFT = 1.5
_PRIOR_ROWS = 3

MAX_TERMS = _SWEEPS * _NEW_TERMS_PER_SWEEP


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``term_weights`` is aligned with ``terms``; ``dense_weights[0]`` is the intercept."""

    terms: list[int]
    term_weights: list[float]
    dense_weights: list[float]

    def predict(self, terms: pa.ListArray, dense: np.ndarray) -> np.ndarray:
        """Predict each row's probability from its distinct ``terms`` and ``dense`` features."""
        term_indices = pc.index_in(terms.flatten(), pa.array(self.terms, pa.int32()))
        rows = np.searchsorted(
            np.cumsum(terms.value_lengths()),
            pc.indices_nonzero(term_indices.is_valid()),
            "right",
        )
        weights = np.array(self.term_weights, float)[
            term_indices.drop_null().to_numpy()
        ]
        term_scores = np.bincount(rows, weights, len(terms))
        return _sigmoid(
            term_scores + self.dense_weights[0] + dense @ self.dense_weights[1:]
        )


def fit(
    terms: pa.ListArray, dense: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> LinearModel:
    """Fit a sparse, L1-regularized model by coordinate descent. Rows with a NaN label are skipped.

    Each sweep activates the terms whose gradients most exceed their penalty. As in the adaptive lasso (Zou, 2006),
    individually predictive terms are penalized less, so a rare slur is learned before a weakly correlated common word.
    """
    label_mask = (~np.isnan(labels)).astype(float)
    labels = np.nan_to_num(labels)
    vocabulary, postings, offsets = _build_postings(terms, labels > 0)
    thresholds = (
        l1_penalty
        * (_MIN_LIFT / _compute_lifts(postings, offsets, labels, label_mask)) ** 2
    )
    dense = np.column_stack([np.ones(len(labels)), dense])
    ridge = np.array([1e-3] + [_DENSE_L2_PENALTY] * (dense.shape[1] - 1))
    weights = np.zeros(len(vocabulary))
    dense_weights = np.zeros(dense.shape[1])
    margins = np.zeros(len(labels))

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(margins[rows])
        return (labels[rows] - probs) * label_mask[rows], probs * (
            1 - probs
        ) * label_mask[rows]

    def refit_dense() -> None:
        for _ in range(4):
            residuals, curvatures = compute_derivatives(slice(None))
            hessian = dense.T @ (dense * curvatures[:, None]) + np.diag(ridge)
            step = np.linalg.solve(hessian, dense.T @ residuals - ridge * dense_weights)
            step /= max(1, np.abs(step).max() / _MAX_STEP_SIZE)
            dense_weights[:] += step
            margins[:] += dense @ step

    refit_dense()
    for _ in range(_SWEEPS if len(vocabulary) else 0):
        gradients = np.add.reduceat(
            compute_derivatives(slice(None))[0].astype(np.float32)[postings],
            offsets[:-1],
        )
        excess = np.where(weights > 0, 0, gradients - thresholds) / np.sqrt(
            np.diff(offsets)
        )
        candidates = np.flatnonzero(excess > 0)
        new_terms = candidates[
            np.argsort(-excess[candidates], kind="stable")[:_NEW_TERMS_PER_SWEEP]
        ]
        for term in (*np.flatnonzero(weights), *new_terms):
            term_rows = postings[offsets[term] : offsets[term + 1]]
            residuals, curvatures = compute_derivatives(term_rows)
            penalty_gradient = thresholds[term] + _TERM_L2_PENALTY * weights[term]
            step = (residuals.sum() - penalty_gradient) / (
                curvatures.sum() + _TERM_L2_PENALTY
            )
            step = max(min(step, _MAX_STEP_SIZE), -_MAX_STEP_SIZE / 2, -weights[term])
            weights[term] += step
            margins[term_rows] += step
        refit_dense()
    active = weights > 0
    return LinearModel(
        vocabulary[active].tolist(), weights[active].tolist(), dense_weights.tolist()
    )


def _build_postings(
    terms: pa.ListArray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index (vocabulary, postings, offsets) of the terms found in at least two positive rows."""
    positive_terms, counts = np.unique(
        terms.filter(is_positive).flatten().to_numpy(), return_counts=True
    )
    vocabulary = positive_terms[counts > 1]
    term_indices = pc.index_in(terms.flatten(), pa.array(vocabulary, pa.int32()))
    pairs = term_indices.drop_null().to_numpy().astype(np.int64)
    offsets = arrays.offsets(np.bincount(pairs, minlength=len(vocabulary)))
    pairs <<= 32
    pairs |= arrays.parent_indices(terms.value_lengths().to_numpy())[
        np.asarray(term_indices.is_valid())
    ]
    pairs.sort()
    return vocabulary, pairs.astype(np.int32), offsets


def _compute_lifts(
    postings: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    label_mask: np.ndarray,
) -> np.ndarray:
    """Compute each term's log-odds lift over the base rate, smoothed with pseudo-counts at that rate."""
    base_rate = (labels.sum() + 1) / (label_mask.sum() + 2)
    positives, totals = (
        np.add.reduceat(x.astype(np.float32)[postings], offsets[:-1])
        for x in (labels, label_mask)
    )
    odds = (positives + _PRIOR_ROWS * base_rate) / (
        totals - positives + _PRIOR_ROWS * (1 - base_rate)
    )
    return np.maximum(np.log(odds * (1 - base_rate) / base_rate), 1e-3)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
