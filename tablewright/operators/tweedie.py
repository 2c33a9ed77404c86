"""Tweedie regression with a log link and a ridge penalty, fitted with Newton's method.

MLlib's generalised linear model scales its penalty differently and fits one hyperparameter setting per
run. Here, each scan computes the loss, gradient and Hessian for all settings that have not yet converged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablewright.errors import NotConvergedError
from tablewright.functions.scalars import number
from tablewright.operators.blocks import cached_blocks
from tablewright.operators.least_squares import Scatter
from tablewright.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_SCANS = 100
# Newton's method converges quadratically, so the step after one this small would be about 1e-10.
STEP_TOLERANCE = 1e-5


@dataclass
class _OptimizerState:
    """Solver state for one (power, alpha). Coefficients are the intercept, then the centred feature weights."""

    power: float
    alpha: float
    trial: np.ndarray
    accepted: np.ndarray
    loss: float = np.inf
    converged: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step from the trial point, or backtrack by halving the step if the loss increased."""
        penalty = self.alpha * (np.arange(len(self.trial)) > 0)
        loss += penalty @ self.trial**2 / 2
        if not loss <= self.loss + 1e-12 * abs(self.loss):
            self.trial = (self.trial + self.accepted) / 2
            return
        step = np.linalg.lstsq(
            hessian + np.diag(penalty), gradient + penalty * self.trial, rcond=1e-13
        )[0]
        self.loss, self.accepted, self.trial = loss, self.trial, self.trial - step
        self.converged = np.abs(step).max() < STEP_TOLERANCE


def fit_log_link(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    scatter: Scatter,
    param_grid: Sequence[tuple[float, float]],
) -> list[tuple[float, np.ndarray]]:
    """Fit an intercept and weights for each (power, alpha), given complete rows and their ``scatter``.

    Each fit minimises half the mean Tweedie deviance plus ``alpha * sum(w^2) / 2``.
    """
    for power, _ in param_grid:
        if (
            scatter.low[-1] < 0
            or scatter.high[-1] == 0
            or (power >= 2 and scatter.low[-1] == 0)
        ):
            raise ValueError(
                f"{target} has values outside the range of a Tweedie distribution of power {power}"
            )
    centre = scatter.mean[: len(features)]
    initial_coefficients = np.append(np.log(scatter.mean[-1]), np.zeros(len(features)))
    states = [
        _OptimizerState(power, alpha, initial_coefficients, initial_coefficients)
        for power, alpha in param_grid
    ]

    with cached_blocks(train.select(*map(number, [*features, target]))) as blocks:
        for _ in range(MAX_SCANS):
            trials = {
                index: (state.power, state.trial)
                for index, state in enumerate(states)
                if not state.converged
            }
            if not trials:
                break
            for index, sums in blocks.aggregate(
                partial(_compute_loss_and_derivatives, trials, centre), _add_elementwise
            ).items():
                states[index].advance(*(total / scatter.n for total in sums))
    if not all(state.converged for state in states):
        raise NotConvergedError(
            f"a Tweedie fit had not converged after {MAX_SCANS} scans"
        )
    return [
        (float(state.trial[0] - centre @ state.trial[1:]), state.trial[1:])
        for state in states
    ]


def _compute_loss_and_derivatives(
    trials: dict, centre: np.ndarray, block: np.ndarray
) -> dict:
    """Compute a block's half deviance (up to a constant), gradient and Hessian at each trial point."""
    y = block[-1]
    design = np.vstack([np.ones_like(y), block[:-1] - centre[:, None]])
    sums = {}
    for index, (power, coefficients) in trials.items():
        eta = coefficients @ design
        with np.errstate(over="ignore", invalid="ignore"):
            expected, observed = np.exp((2 - power) * eta), y * np.exp(
                (1 - power) * eta
            )
            expected_term = eta if power == 2 else expected / (2 - power)
            observed_term = y * eta if power == 1 else observed / (1 - power)
            # The loss is non-convex for power > 2, so use the expected Hessian (Fisher scoring).
            hessian_weights = (
                expected
                if power > 2
                else (2 - power) * expected + (power - 1) * observed
            )
            sums[index] = (
                np.sum(expected_term - observed_term),
                design @ (expected - observed),
                (design * hessian_weights) @ design.T,
            )
    return sums


def _add_elementwise(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right))
