"""Newton's method for convex losses whose derivatives are aggregated by Spark.

The pass over the data dominates the cost of an iteration, and second-order steps converge in
about ten passes where gradient methods take hundreds.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Relative loss increases below this are treated as floating-point noise from summation order.
SUMMATION_NOISE = 1e-10


class Derivatives(NamedTuple):
    """Loss, gradient and Hessian; the first axis indexes independent problems."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


class OptimizationResult(NamedTuple):
    """Each problem's best point and loss, with the iteration count and convergence status."""

    points: np.ndarray
    losses: np.ndarray
    iterations: int
    converged: bool


def minimize(
    compute_derivatives: Callable[[np.ndarray], Derivatives],
    initial_points: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> OptimizationResult:
    """Minimize one problem per row of ``initial_points`` until no step exceeds ``tolerance``.

    A step that increases a problem's loss is halved and retried in the next pass. A problem also
    counts as converged once the predicted improvement is below its loss's floating-point precision.
    """
    points = initial_points.astype(float)
    steps = np.zeros(initial_points.shape)
    losses = np.full(len(initial_points), np.inf)
    for iteration in range(1, max_iterations + 1):
        trial = compute_derivatives(points + steps)
        if iteration == 1 and not np.isfinite(trial.loss).all():
            raise ValueError(
                "The loss is not finite at the start; some input is not a number"
            )
        accepted = trial.loss <= losses * (1 + SUMMATION_NOISE)
        points[accepted] += steps[accepted]
        losses[accepted] = trial.loss[accepted]
        neg_gradient = -trial.gradient[accepted, :, np.newaxis]
        steps[accepted] = np.linalg.solve(trial.hessian[accepted], neg_gradient)[..., 0]
        steps[~accepted] /= 2
        loss_deltas = (trial.gradient * steps).sum(axis=1) / 2
        within_tolerance = (np.abs(steps).max(axis=1) <= tolerance) | (
            -loss_deltas <= np.spacing(losses)
        )
        if (accepted & within_tolerance).all():
            # A step this small needs no extra pass: the quadratic model gives its change in loss.
            return OptimizationResult(
                points + steps, losses + loss_deltas, iteration, True
            )
    return OptimizationResult(points, losses, max_iterations, False)
