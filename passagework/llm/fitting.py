"""Helpers for fitting this package's small linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute log(1 + exp(values)) without overflow."""
    return np.logaddexp(0, values)


def minimize(
    objective: Objective, num_weights: int, penalty: float, steps: int = 60
) -> np.ndarray:
    """Use L-BFGS to find the weights that minimise a convex loss plus `penalty / 2` times their squared L2 norm.

    `objective` returns the loss and its gradient.
    """

    def evaluate_with_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalty / 2 * (weights @ weights), gradient + penalty * weights

    weights, history = np.zeros(num_weights), deque(maxlen=10)
    loss, gradient = evaluate_with_penalty(weights)
    for _ in range(steps):
        if np.abs(gradient).max(initial=0) < 1e-4:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := evaluate_with_penalty(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - trial[0] <= 1e-9 * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps and gradient deltas (two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
