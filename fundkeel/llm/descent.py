"""Minibatch gradient descent for small networks trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np


def iter_minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling every epoch. Yield nothing if ``num_rows`` is 0."""
    pending_indices = np.empty(0, np.int64)
    for _ in range(steps if num_rows else 0):
        if len(pending_indices) < batch_size:
            pending_indices = np.concatenate(
                [pending_indices, rng.permutation(num_rows)]
            )
        yield pending_indices[:batch_size]
        pending_indices = pending_indices[batch_size:]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, model: object, learning_rate: float, steps: int) -> None:
        self.model = model
        self.learning_rate = learning_rate
        self.steps = steps
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.taken = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Update the model's parameters in place. ``gradients`` is keyed by attribute name."""
        current_lr = self.learning_rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0.0, 0.0))
            mean, mean_sq = self.moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            denominator = np.sqrt(mean_sq / (1 - 0.99**self.taken)) + 1e-6
            getattr(self.model, name)[...] -= (
                current_lr * mean / (1 - 0.9**self.taken) / denominator
            )
