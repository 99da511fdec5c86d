"""Numerical optimization helpers for fitting small convex models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_iterations: int = 100,
) -> np.ndarray:
    """Run L-BFGS starting from zero weights; ``objective`` returns the loss and its gradient."""
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_newton_direction(gradient, history)
        if -(step @ gradient) <= _TOLERANCE * max(abs(loss), 1.0):
            break
        new_loss, new_gradient = objective(weights + step)
        while not new_loss <= loss + 1e-4 * (step @ gradient):
            step /= 2
            new_loss, new_gradient = objective(weights + step)
        if step @ (gradient_delta := new_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
