"""Cumulative-link regression (McCullagh, 1980) with an L1 penalty, on binary features.

An example's score is the sum of its feature weights, and the probability of level k + 1 or above is
``sigmoid(score - thresholds[k])``. All levels share the weights, and the thresholds are ordered.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm import arrays

# Each pass adds the top-ranked features to the active set, then runs a fixed number of gradient steps.
_PASSES = 5
_FEATURES_PER_PASS = 100
_STEPS_PER_PASS = 300


class OrdinalFit(NamedTuple):
    """A fitted model: sorted features with non-zero weights, those weights, and thresholds between adjacent levels."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return P(level >= k) for each row of a ragged array of distinct features; it is 1 for the lowest level."""
        known_indices = np.flatnonzero(arrays.is_in(features, self.features))
        weights = self.weights[np.searchsorted(self.features, features[known_indices])]
        scores = np.bincount(
            np.searchsorted(offsets, known_indices, side="right") - 1,
            weights,
            len(offsets) - 1,
        )
        return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ordered thresholds: the first is unchanged, the rest add softplus increments."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def _compute_gradients(
    scores: np.ndarray, raw_thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the mean negative log-likelihood with respect to ``scores`` and ``raw_thresholds``."""
    cutpoints = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    upper = _sigmoid(cutpoints[levels + 1] - scores)
    lower = _sigmoid(cutpoints[levels] - scores)
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[levels]
    cutpoint_grad = np.bincount(levels + 1, upper - 1 - gap_term, len(cutpoints))
    cutpoint_grad += np.bincount(levels, lower + gap_term, len(cutpoints))
    raw_threshold_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.concatenate(
        [[1], _sigmoid(raw_thresholds[1:])]
    )
    return (1 - upper - lower) / len(levels), raw_threshold_grad / len(levels)


def _run_proximal_gradient(
    design: np.ndarray,
    levels: np.ndarray,
    weights: np.ndarray,
    raw_thresholds: np.ndarray,
    penalties: np.ndarray,
) -> list[np.ndarray]:
    """Optimize (weights, raw_thresholds) with accelerated proximal gradient steps."""
    step_size = 2 / (
        np.linalg.eigvalsh(design.T @ design).max(initial=0) / len(levels)
        + len(raw_thresholds)
    )
    shrinkage = step_size * np.concatenate([penalties, np.zeros(len(raw_thresholds))])
    current = lookahead = np.concatenate([weights, raw_thresholds])
    for iteration in range(_STEPS_PER_PASS):
        score_grad, raw_threshold_grad = _compute_gradients(
            design @ lookahead[: len(weights)].astype(np.float32),
            lookahead[len(weights) :],
            levels,
        )
        updated = lookahead - step_size * np.concatenate(
            [score_grad.astype(np.float32) @ design, raw_threshold_grad]
        )
        previous = current
        current = updated - updated.clip(-shrinkage, shrinkage)
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    return np.split(current, [len(weights)])


def fit_ordinal(
    features: np.ndarray, offsets: np.ndarray, levels: np.ndarray, penalty: float
) -> OrdinalFit:
    """Fit a model on a ragged array of distinct features per example. ``levels`` must be consecutive from 0."""
    feature_ids, col_indices = np.unique(features, return_inverse=True)
    row_indices = arrays.lengths_to_row_indices(np.diff(offsets))
    weights = np.zeros(len(feature_ids))
    raw_thresholds = np.zeros(levels.max(initial=0))
    if not len(raw_thresholds):
        return OrdinalFit(feature_ids[:0], weights[:0], raw_thresholds)
    # Standardizing the columns allows larger steps. The penalty is rescaled, so the optimum is unchanged.
    mean = np.bincount(col_indices, minlength=len(feature_ids)) / len(levels)
    std = np.sqrt(mean * (1 - mean)) + 1e-3
    for _ in range(_PASSES):
        score_grad, _ = _compute_gradients(
            np.bincount(row_indices, weights[col_indices], len(levels))
            - mean @ weights,
            raw_thresholds,
            levels,
        )
        abs_grad = np.abs(
            np.bincount(col_indices, score_grad[row_indices], len(feature_ids))
            - mean * score_grad.sum()
        )
        kkt_violation = np.where(weights == 0, (abs_grad - penalty) / std, -np.inf)
        active = np.union1d(
            np.flatnonzero(weights),
            np.argsort(-kkt_violation, kind="stable")[:_FEATURES_PER_PASS],
        )
        is_active = arrays.is_in(col_indices, active)
        design = np.zeros((len(levels), len(active)))
        design[
            row_indices[is_active], np.searchsorted(active, col_indices[is_active])
        ] = 1
        design = ((design - mean[active]) / std[active]).astype(np.float32)
        scaled_weights, raw_thresholds = _run_proximal_gradient(
            design,
            levels,
            weights[active] * std[active],
            raw_thresholds,
            penalty / std[active],
        )
        weights[active] = scaled_weights / std[active]
    return OrdinalFit(
        feature_ids[weights != 0],
        weights[weights != 0],
        _to_ordered_thresholds(raw_thresholds) + mean @ weights,
    )
