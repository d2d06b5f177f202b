"""Batched limited-memory BFGS (Nocedal 1980), with one objective evaluation per step."""

from collections import deque

import numpy as np


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", left, right)


class QuasiNewton:
    """L-BFGS minimizer for a batch of independent problems, with parameters along axis 0.

    The caller evaluates ``trial`` and passes the result to ``tell``, so one pass over the data can serve every
    problem. There is no line search: a rejected step still updates the curvature estimate and reduces the step size.
    """

    def __init__(
        self, start: np.ndarray, curvature: np.ndarray | float = 1.0, memory: int = 10
    ):
        self.trial = self.best = start
        self.value = np.full(start.shape[1:], np.inf)
        self.expected_gain = self.value
        self._gradient = np.zeros_like(start)
        self._curvature = curvature
        self._scale = self._step = np.ones(start.shape[1:])
        self._history = deque(maxlen=memory)

    def tell(self, value: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Record the objective and gradient at ``trial``, pick the next trial, and return an improvement mask."""
        s = self.trial - self.best
        y = gradient - self._gradient
        sy = _dot(s, y)
        scaled_yy = _dot(y, y / self._curvature)
        curvature_ok = sy > 1e-10 * scaled_yy
        if curvature_ok.any():
            self._history.append((s, y, curvature_ok / np.where(curvature_ok, sy, 1)))
            self._scale = np.where(
                curvature_ok, sy / np.where(curvature_ok, scaled_yy, 1), self._scale
            )
        improved = value < self.value
        self.best, self.value = np.where(improved, self.trial, self.best), np.where(
            improved, value, self.value
        )
        self._gradient = np.where(improved, gradient, self._gradient)
        self._step = np.where(improved, np.minimum(1, 4 * self._step), self._step / 3)
        direction = self._direction()
        scaled_gradient = self._gradient / self._curvature
        self.expected_gain = (
            np.maximum(
                _dot(self._gradient, direction), _dot(self._gradient, scaled_gradient)
            )
            / 2
        )
        self.trial = self.best - self._step * direction
        return improved

    def reassess(self, changed: np.ndarray) -> None:
        """Schedule re-evaluation of the best point for the problems whose objective has ``changed``."""
        self.trial = np.where(changed, self.best, self.trial)
        self.value = np.where(changed, np.inf, self.value)

    def branch(self, indices: list[int]) -> None:
        """Replace the batch with copies of the problems at ``indices`` on the last axis, keeping their full state."""
        for name in (
            "trial",
            "best",
            "value",
            "expected_gain",
            "_gradient",
            "_curvature",
            "_scale",
            "_step",
        ):
            setattr(self, name, getattr(self, name)[..., indices])
        for i, entry in enumerate(list(self._history)):
            self._history[i] = tuple(array[..., indices] for array in entry)

    def _direction(self) -> np.ndarray:
        direction, alphas = self._gradient.copy(), []
        for s, y, rho in reversed(self._history):
            alphas.append(rho * _dot(s, direction))
            direction -= alphas[-1] * y
        direction *= self._scale / self._curvature
        for (s, y, rho), alpha in zip(self._history, reversed(alphas)):
            direction += (alpha - rho * _dot(y, direction)) * s
        return direction
