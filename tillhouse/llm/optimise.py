"""Gradient descent for the small models in this package."""

from collections.abc import Callable, Sequence

import numpy as np


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `weights` in place using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradient_fn()
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            bias_correction = 1 - 0.9**step
            param -= (
                rate
                * (1 - (step - 1) / steps)
                * (first_moment / bias_correction)
                / (np.sqrt(second_moment / bias_correction) + 1e-8)
            )
