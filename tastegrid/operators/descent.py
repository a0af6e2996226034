"""Gradient descent on the mean squared error, with step size decaying as 1 / sqrt(iteration)."""

import math
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple, Self

import numpy as np

from tastegrid.operators.linear import SquaredError

MAX_ITERATIONS = 100
STEP_SIZE = 1.0
TOLERANCE = 1e-3

# A run has diverged once its MSE exceeds this multiple of the MSE at zero weights.
_DIVERGENCE_FACTOR = 1e6


class Step(NamedTuple):
    """The ``weights`` after an ``iteration``, and the L2 norm of that iteration's update."""

    iteration: int
    weights: np.ndarray
    move_length: float

    @classmethod
    def origin(cls, width: int) -> Self:
        return cls(0, np.zeros(width), 0.0)

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> Self:
        return cls(**{**state, "weights": np.array(state["weights"])})

    def to_json(self) -> dict[str, Any]:
        return {**self._asdict(), "weights": self.weights.tolist()}

    @property
    def weight_length(self) -> float:
        return math.hypot(*self.weights)

    @property
    def is_finite(self) -> bool:
        return bool(np.isfinite(self.weights).all())

    def has_converged(self, tolerance: float = TOLERANCE) -> bool:
        return self.iteration >= 2 and self.move_length < tolerance * max(
            self.weight_length, 1.0
        )

    def advance(self, loss: SquaredError, step_size: float) -> Self:
        iteration = self.iteration + 1
        with np.errstate(over="ignore", invalid="ignore"):
            update = step_size / math.sqrt(iteration) * loss.gradient(self.weights)
            return Step(iteration, self.weights - update, math.hypot(*update))


def descend(
    loss: SquaredError,
    step: Step,
    iterations: int = MAX_ITERATIONS,
    step_size: float = STEP_SIZE,
    tolerance: float = TOLERANCE,
) -> Iterator[Step]:
    """Yield full-batch steps after ``step`` until convergence or the ``iterations`` limit."""
    while step.iteration < iterations and not step.has_converged(tolerance):
        step = step.advance(loss, step_size)
        yield step


def run_stochastic_descent(
    batch_losses: Sequence[SquaredError], width: int, step_size: float = STEP_SIZE
) -> Step:
    """Run stochastic gradient descent from zero weights, taking one step per mini-batch."""
    step = Step.origin(width)
    for loss in batch_losses:
        step = step.advance(loss, step_size)
    return step


def evaluate_step_size(
    loss: SquaredError, width: int, step_size: float, iterations: int = MAX_ITERATIONS
) -> tuple[str, int, float | None]:
    """Run gradient descent from zero weights and return its status, last iteration and MSE.

    The status is "diverged", "converged" or "limit". The MSE is None if the run diverged.
    """
    step = Step.origin(width)
    mse = loss.mse(step.weights)
    divergence_threshold = _DIVERGENCE_FACTOR * mse
    for step in descend(loss, step, iterations, step_size):
        mse = loss.mse(step.weights)
        if not math.isfinite(mse) or mse > divergence_threshold:
            return "diverged", step.iteration, None
    return "converged" if step.has_converged() else "limit", step.iteration, mse
