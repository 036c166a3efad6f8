"""Small numpy pieces shared by the classifiers that are trained here."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class Adam:
    """Gradient steps with per-parameter rates, over a dict of arrays changed in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self._square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean, square = self._mean[name], self._square[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            self.parameters[name] -= scale * mean / (np.sqrt(square) + 1e-8)


def scatter_rows(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of `rows` by their index, as a table of `size` rows."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        ordered = index[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        out[ordered[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def prior_shift(share: float, sampled: float) -> float:
    """What to add to a logit learned on a sample with `sampled` ones for the true `share`."""
    logit = lambda p: float(np.log(p / (1 - p)))
    clip = lambda p: min(max(p, 1e-3), 1 - 1e-3)
    return logit(clip(share)) - logit(clip(sampled))
