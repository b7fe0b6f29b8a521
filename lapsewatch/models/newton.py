"""Newton solver for L2-regularized linear models, with one pass over the data per iteration.

Each task sums the loss, gradient and Hessian of its partition for several candidate step sizes at
once; only these partial sums are collected. Unlike a first-order method, the solver needs no
preconditioning, so near-constant features do no harm. The stopping criteria measure the gap to the
optimum rather than the progress between iterations.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.sources.package import ship_package

MAX_STEPS = 200

# The SVM has converged once its relative duality gap is within this tolerance.
SVM_GAP_TOLERANCE = 0.005

# Logistic regression has converged once a full Newton step would reduce the objective by less than this.
LOGISTIC_GAIN_TOLERANCE = 1e-12

_STEP_LENGTHS = np.array([2, 1, 0.5, 0.2, 0.05, 0.005])

# Tree aggregation fan-in: executors merge partial sums until at most this many remain to collect.
_MERGED_AT_ONCE = 64

# Maps the signed margins at the candidate and previous weights to each row's smoothed loss, exact loss,
# negative gradient with respect to the margin, and curvature.
Loss = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


class Solution(NamedTuple):
    """Fitted weights (intercept last, if any) and their objective value."""

    weights: np.ndarray
    objective: float


class _NewtonIterate(NamedTuple):
    weights: np.ndarray
    objective: float
    mean_pull: float
    pull: np.ndarray
    step: np.ndarray
    gain: float


@dataclass(frozen=True)
class LinearProblem:
    """An objective: the weighted mean loss over `rows` (is_churn, slots) plus `penalty` times the squared L2 norm.

    Features are standardized as `(slot - center) * scale`. The retained class is weighted by `retained_weight`.
    """

    rows: DataFrame
    partitions: int
    center: np.ndarray
    scale: np.ndarray
    penalty: float
    retained_weight: float = 1.0

    def solve_svm(self) -> Solution:
        """Minimize hinge loss without an intercept, using a smoothed hinge with progressively less smoothing."""
        weights = step = np.zeros(len(self.center))
        smoothing = earlier_smoothing = 2.0
        lower_bound = 0.0
        for _ in range(MAX_STEPS):
            loss = partial(_smoothed_hinge_loss, smoothing, earlier_smoothing)
            state = self._advance(
                weights, step, loss, np.full(len(weights), self.penalty)
            )
            weights = state.weights
            step = state.step
            earlier_smoothing = smoothing
            # The per-row negative gradients lie in [0, 1], so they form a dual feasible point.
            lower_bound = max(
                lower_bound,
                state.mean_pull - state.pull @ state.pull / (4 * self.penalty),
            )
            if state.objective - lower_bound <= SVM_GAP_TOLERANCE * state.objective:
                break
            smoothing_error = (
                state.objective
                - self.penalty * weights @ weights
                - state.mean_pull
                + state.pull @ weights
            )
            if smoothing_error > max(
                0.4 * SVM_GAP_TOLERANCE * state.objective, state.gain / 5
            ):
                smoothing /= 2
        return Solution(weights, state.objective)

    def solve_logistic(self) -> Solution:
        """Minimize logistic loss with an unregularized intercept."""
        weights = step = np.zeros(len(self.center) + 1)
        for _ in range(MAX_STEPS):
            state = self._advance(
                weights,
                step,
                _logistic_loss,
                np.append(np.full(len(self.center), self.penalty), 0),
            )
            weights, step = state.weights, state.step
            if state.gain < LOGISTIC_GAIN_TOLERANCE:
                break
        return Solution(weights, state.objective)

    def _advance(
        self, weights: np.ndarray, step: np.ndarray, loss: Loss, penalties: np.ndarray
    ) -> _NewtonIterate:
        """Run a line search along `step`, then compute the next Newton step at the best candidate."""
        ship_package(self.rows.sparkSession)
        trials = weights + _STEP_LENGTHS[:, None] * step
        dim = len(weights)
        sum_partition = partial(
            _compute_partial_sums,
            self.center,
            self.scale,
            self.retained_weight,
            loss,
            weights,
            trials,
        )
        sums_df, num_partitions = (
            self.rows.mapInArrow(sum_partition, "sums binary"),
            self.partitions,
        )
        while num_partitions > _MERGED_AT_ONCE:
            num_partitions = -(-num_partitions // _MERGED_AT_ONCE)
            sums_df = sums_df.repartition(num_partitions).mapInArrow(
                _merge_partial_sums, "sums binary"
            )
        totals = sum(np.frombuffer(row.sums) for row in sums_df.collect()).reshape(
            len(trials), -1
        )
        means = totals[:, 1:] / totals[:, :1]

        best = np.argmin(means[:, 0] + trials**2 @ penalties)
        (_, exact_loss, mean_neg_grad), neg_loss_grad, hessian = np.split(
            means[best], [3, 3 + dim]
        )
        neg_grad = neg_loss_grad - 2 * penalties * trials[best]
        step = np.linalg.solve(
            hessian.reshape(dim, dim) + np.diag(2 * penalties), neg_grad
        )
        objective = float(exact_loss + trials[best] ** 2 @ penalties)
        return _NewtonIterate(
            trials[best],
            objective,
            mean_neg_grad,
            neg_loss_grad,
            step,
            gain=step @ neg_grad / 2,
        )


def _smoothed_hinge_loss(
    smoothing: float, earlier_smoothing: float, margins: np.ndarray, earlier: np.ndarray
) -> tuple:
    """Evaluate a hyperbolic smoothing of the hinge loss. The curvature takes one factor from the previous
    iterate, which stabilizes Newton's method as the smoothing shrinks (Chan, Golub and Mulet, 1999).
    """
    slack = 1 - margins
    smooth_abs = np.hypot(1 - margins, smoothing)
    smooth_sign = slack / smooth_abs
    earlier_smooth_sign = (1 - earlier) / np.hypot(1 - earlier, earlier_smoothing)
    curvature = (1 - smooth_sign * earlier_smooth_sign) / (2 * smooth_abs)
    return (
        (slack + smooth_abs) / 2,
        np.maximum(slack, 0),
        (1 + smooth_sign) / 2,
        curvature,
    )


def _logistic_loss(margins: np.ndarray, _: np.ndarray) -> tuple:
    loss = np.logaddexp(0, -margins)
    neg_grad = np.exp(-np.logaddexp(0, margins))
    return loss, loss, neg_grad, neg_grad * (1 - neg_grad)


def _compute_partial_sums(
    center: np.ndarray,
    scale: np.ndarray,
    retained_weight: float,
    loss: Loss,
    earlier: np.ndarray,
    trials: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dim = len(earlier)
    sums = np.zeros((len(trials), 4 + dim + dim * dim))
    for batch in batches:
        is_churn = batch["is_churn"].to_numpy() == 1
        row_weights, signed_x = np.where(is_churn, 1.0, retained_weight), np.ones(
            (len(batch), dim)
        )
        signed_x[:, : len(center)] = (
            batch["slots"].flatten().to_numpy().reshape(-1, len(center)) - center
        ) * scale
        signed_x[~is_churn] *= -1
        for trial, trial_sums in zip(trials, sums, strict=True):
            smooth, exact, neg_grad, curvature = (
                row_weights * term
                for term in loss(signed_x @ trial, signed_x @ earlier)
            )
            trial_sums[:4] += (
                row_weights.sum(),
                smooth.sum(),
                exact.sum(),
                neg_grad.sum(),
            )
            trial_sums[4:] += np.append(
                neg_grad @ signed_x, signed_x.T * curvature @ signed_x
            )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partial_sums := [
        np.frombuffer(sums) for batch in batches for sums in batch["sums"].to_pylist()
    ]:
        yield pa.record_batch({"sums": [sum(partial_sums).tobytes()]})
