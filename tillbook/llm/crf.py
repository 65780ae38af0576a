"""A binary linear-chain conditional random field (CRF), vectorised across sequences.

The emission score is a weighted sum of an item's features for label 1, and zero for label 0. Each
pair of adjacent labels has its own transition weight. ``weights`` holds the feature weights
followed by the four transition weights.
"""

from collections.abc import Callable

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_TRANSITIONS = 4
_LBFGS_HISTORY_SIZE = 10


def split_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature weights and the transition matrix, indexed by previous and next label."""
    return weights[:-_NUM_TRANSITIONS], weights[-_NUM_TRANSITIONS:].reshape(2, 2)


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 per item, for sequences of the given lengths.

    ``scores`` holds the concatenated emission scores of all sequences.
    """
    forward, backward = _forward_backward(scores, lengths, transitions)
    return _sigmoid(forward + scores + backward)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Fit weights by minimising the negative log-likelihood plus ``l2_penalty * ||w||^2 / 2``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(features, labels, lengths, weights)
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    return _minimise_lbfgs(
        objective, np.zeros(features.shape[1] + _NUM_TRANSITIONS), max_iter
    )


def negative_log_likelihood(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient, the expected minus the observed feature counts."""
    feature_weights, transitions = split_weights(weights)
    scores = features @ feature_weights
    forward, backward = _forward_backward(scores, lengths, transitions)
    next_idx = np.flatnonzero(concat_ranges(0, lengths) > 0)
    prev_logits = (forward + scores)[next_idx - 1]
    next_logits = (scores + backward)[next_idx]

    # Messages are log odds, so the log partition function accumulates along the all-zeros path.
    final_logits = (forward + scores)[lengths_to_offsets(lengths)[1:] - 1]
    log_partition = np.logaddexp(
        transitions[0, 0], prev_logits + transitions[1, 0]
    ).sum()
    log_partition += np.logaddexp(0, final_logits).sum()
    observed = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=_NUM_TRANSITIONS
    )
    loss = log_partition - scores @ labels - transitions.ravel() @ observed

    joint = np.stack(
        [np.zeros(len(next_idx)), next_logits, prev_logits, prev_logits + next_logits]
    ) + transitions.reshape(-1, 1)
    joint = np.exp(joint - joint.max(axis=0))
    expected = (joint / joint.sum(axis=0)).sum(axis=1)
    errors = _sigmoid(forward + scores + backward) - labels
    return float(loss), np.concatenate([errors @ features, expected - observed])


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each item, as log odds."""
    return (
        _forward_pass(scores, lengths, transitions),
        _forward_pass(scores[::-1], lengths[::-1], transitions.T)[::-1],
    )


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run the forward recursion one step at a time across all sequences, sorted longest first."""
    messages = np.zeros(len(scores))
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths)]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))
    (t00, t01), (t10, t11) = transitions
    for step in range(1, len(num_active) - 1):
        indices = starts[: num_active[step]] + (step - 1)
        logits = messages[indices] + scores[indices]
        messages[indices + 1] = np.logaddexp(t01, logits + t11) - np.logaddexp(
            t00, logits + t10
        )
    return messages


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient < 1e-7 * max(value, 1):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step /= 2
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
