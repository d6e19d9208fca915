"""A linear-chain conditional random field with binary labels 0 and 1 (Lafferty et al., 2001).

Sequences are concatenated in one matrix: sequence `i` spans rows `offsets[i]:offsets[i + 1]`.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-6


class Posterior(NamedTuple):
    """Per-row probability of label 1, expected transition counts and log Z over all sequences."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class ChainCrf(NamedTuple):
    """A CRF with emission scores of `features @ weights` for label 1 and zero for label 0.

    Transition scores are indexed as `transitions[previous_label, next_label]`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def posterior(self, features: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Run forward-backward on log odds, vectorized across sequences at each time step."""
        emissions = np.einsum("ij,j->i", features, self.weights)
        steps = _rows_by_position(offsets)[1:]
        forward = emissions.copy()
        backward = np.zeros(len(emissions))
        log_partition = 0.0
        for rows in steps:
            to_zero, to_one = _compute_messages(forward[rows - 1], self.transitions)
            forward[rows] += to_one - to_zero
            log_partition += to_zero.sum()
        for rows in reversed(steps):
            to_zero, to_one = _compute_messages(
                emissions[rows] + backward[rows], self.transitions.T
            )
            backward[rows - 1] = to_one - to_zero
        log_partition += np.logaddexp(
            0, forward[offsets[1:][np.diff(offsets) > 0] - 1]
        ).sum()

        rows = _rows_with_predecessor(offsets)
        labels = np.arange(2)
        prev_scores = np.multiply.outer(labels, forward[rows - 1])[:, None]
        next_scores = np.multiply.outer(labels, emissions[rows] + backward[rows])
        joint = self.transitions[:, :, None] + prev_scores + next_scores
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        transitions = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        marginals = np.exp(-np.logaddexp(0, -(forward + backward)))
        return Posterior(marginals, transitions, log_partition)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    iterations: int,
) -> ChainCrf:
    """Fit a CRF by maximising the conditional log likelihood of `labels` with an L2 `penalty`."""
    rows = _rows_with_predecessor(offsets)
    transition_counts = np.bincount(2 * labels[rows - 1] + labels[rows], minlength=4)
    observed = np.concatenate([features[labels == 1].sum(axis=0), transition_counts])

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, transitions, log_partition = build_model(params).posterior(
            features, offsets
        )
        expected = np.concatenate(
            [np.einsum("i,ij->j", marginals, features), transitions.ravel()]
        )
        loss = log_partition - params @ observed + penalty / 2 * params @ params
        return loss, expected - observed + penalty * params

    return build_model(
        _minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(observed)), iterations)
    )


def _compute_messages(
    log_odds: np.ndarray, transitions: np.ndarray
) -> list[np.ndarray]:
    """Compute the log-space messages from each row to both labels of the adjacent row."""
    return [
        np.logaddexp(from_zero, log_odds + from_one)
        for from_zero, from_one in transitions.T
    ]


def _rows_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group row indices by their position within a sequence."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts.tolist())
    ]


def _rows_with_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of rows that have a predecessor in their sequence."""
    return np.delete(np.arange(offsets[-1] + 1), offsets)


def _minimise_lbfgs(
    objective: Objective, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise a strictly convex `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        slope, step_size = gradient @ direction, 1.0
        if -slope <= _TOLERANCE * max(loss, 1):
            break
        new_loss, new_gradient = objective(params + direction)
        while new_loss > loss + _SUFFICIENT_DECREASE * step_size * slope:
            step_size /= 2
            new_loss, new_gradient = objective(params + step_size * direction)
        history.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
