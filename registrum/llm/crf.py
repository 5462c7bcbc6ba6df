"""A linear-chain conditional random field (CRF) with labels 0 and 1, vectorised over sequences.

Sequences are concatenated into shared arrays, and the `is_start` mask marks where each begins.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Probabilities saturate beyond this logit. Clipping keeps products from underflowing to zero.
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: `weights` score label 1 against 0, and `transitions[a, b]` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        return forward_backward(features @ self.weights, self.transitions, is_start)[0]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the label 1 marginals, expected transition counts and log normaliser."""
    scores = scores.clip(-_MAX_LOGIT, _MAX_LOGIT)
    # Zero the transition scores at each sequence start to decouple it from the previous sequence.
    potentials = np.exp(
        transitions[:, :, None] * ~is_start + np.stack([0 * scores, scores])
    )
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max()

    forward = _prefix_products(potentials, max_length).sum(axis=0)
    next_potentials = np.concatenate([potentials[:, :, 1:], np.ones((2, 2, 1))], axis=2)
    backward = _prefix_products(
        next_potentials.swapaxes(0, 1)[:, :, ::-1], max_length
    ).sum(axis=0)[:, ::-1]

    pair_forward = np.roll(forward, 1, axis=1)[:, None] * potentials
    pair_probs = pair_forward * backward
    pair_probs /= pair_probs.sum(axis=(0, 1))
    log_normaliser = np.log(pair_forward.sum(axis=(0, 1))).sum()
    return (
        pair_probs[:, 1].sum(axis=0),
        (pair_probs * ~is_start).sum(axis=2),
        log_normaliser,
    )


def fit(
    features: np.ndarray, labels: np.ndarray, is_start: np.ndarray, penalty: float
) -> ChainModel:
    """Fit a CRF by maximising mean log-likelihood minus `penalty` * squared L2 norm / 2."""
    observed = np.zeros((2, 2))
    np.add.at(observed, (np.roll(labels, 1)[~is_start], labels[~is_start]), 1)

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ params[4:]
        transitions = params[:4].reshape(2, 2)
        marginals, expected, log_normaliser = forward_backward(
            scores, transitions, is_start
        )
        gold_score = (
            scores.clip(-_MAX_LOGIT, _MAX_LOGIT) @ labels
            + (transitions * observed).sum()
        )
        grad = np.append(expected - observed, (marginals - labels) @ features) / len(
            labels
        )
        loss = (log_normaliser - gold_score) / len(
            labels
        ) + penalty * params @ params / 2
        return loss, grad + penalty * params

    best_params = np.zeros(4 + features.shape[1])
    if len(labels):
        best_params = _minimise_lbfgs(compute_loss_and_grad, best_params)
    return ChainModel(best_params[4:], best_params[:4].reshape(2, 2))


def _prefix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Multiply 2 x 2 matrices over trailing windows of at least `min_window`, scaled to sum to 1."""
    products = matrices / matrices.sum(axis=(0, 1))
    window_size = 1
    while window_size < min_window:
        left = products[:, :, :-window_size]
        right = products[:, :, window_size:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, window_size:] = combined / combined.sum(axis=(0, 1))
        window_size *= 2
    return products


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise `loss_fn` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    loss, grad = loss_fn(params)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ direction / (param_diff @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            param_diff, grad_diff = history[-1]
            direction = direction * (param_diff @ grad_diff) / (grad_diff @ grad_diff)
        for (param_diff, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_diff @ direction / (param_diff @ grad_diff))
                * param_diff
            )

        for step_size in 0.5 ** np.arange(20):
            new_loss, new_grad = loss_fn(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * grad @ direction:
                break
        if loss - new_loss < 1e-5 * abs(loss):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((step_size * direction, new_grad - grad))
        params = params + step_size * direction
        loss = new_loss
        grad = new_grad
    return params
