"""L-BFGS with a backtracking line search. See Nocedal and Wright, "Numerical Optimization"."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    hessian_diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return the point that minimises a convex ``objective``, starting from ``x0``.

    ``objective`` returns the loss and its gradient. ``hessian_diagonal`` is an estimate of the
    second derivative in each coordinate. The search stops when a step's predicted relative
    decrease in the loss falls below ``tolerance``.
    """
    x, (loss, gradient), history = x0, objective(x0), deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction / hessian_diagonal
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diagonal))
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while True:
            predicted_decrease = -gradient @ direction
            if not predicted_decrease > tolerance * max(loss, 1):
                return x
            new_loss, new_gradient = objective(x + direction)
            if new_loss <= loss - 1e-4 * predicted_decrease:
                break
            direction = direction / 2
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        loss = new_loss
        gradient = new_gradient
