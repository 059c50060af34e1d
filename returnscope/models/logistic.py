"""Class-balanced logistic regression with an L2 penalty, fitted to its exact optimum.

The one-hot indicators of a categorical feature are collinear with the intercept, so only the
penalty determines how the effect is split between them, and that split sets the scores of rare and
unseen values. Spark ML's first-order solver needs hundreds of passes to converge on it. Newton's
method needs about eight: each task sums the derivatives over its partition, and Spark aggregates
the partial sums.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.functions.literals import array_literal
from returnscope.functions.odds import sigmoid
from returnscope.models.encoding import Encoder, FeatureSet, Summary
from returnscope.operators.newton import Derivatives, OptimizationResult, minimize
from returnscope.operators.reshape import alias_columns
from returnscope.runtime.scratch import cached

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_TOLERANCE = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients, in the encoder's input order, with convergence statistics."""

    encoder: Encoder
    coefficients: list[float]
    intercept: float
    objective: float
    iterations: int

    def log_odds(self) -> Column:
        """Build an expression for the log-odds of a return from the feature columns."""
        scaled = self.encoder.scaled().values()
        indicator_coefs = array_literal(
            self.coefficients[len(scaled) :], "array<double>"
        )
        terms = [value * weight for value, weight in zip(scaled, self.coefficients)]
        terms += [
            F.zeroifnull(F.get(indicator_coefs, index))
            for index in self.encoder.active().values()
        ]
        return sum(terms, F.lit(self.intercept))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted return ``probability`` to ``df``."""
        return df.withColumn("probability", sigmoid(self.log_odds()))


@dataclass(frozen=True)
class Logistic:
    """Minimizes the total class-balanced log loss plus half the sum of squared coefficients.

    The Newton solver stores a Hessian, which is quadratic in the number of inputs. For many
    thousands of inputs, set ``solver`` to 'lbfgs' to use Spark ML's solver. A fit that does not
    converge raises ``ConvergenceError``.
    """

    max_iterations: int = 2000
    solver: Literal["newton", "lbfgs"] = "newton"

    def fit(
        self, train: DataFrame, features: FeatureSet, summary: Summary
    ) -> LogisticModel:
        """Fit on ``train``, using its precomputed ``summary`` statistics."""
        summary.require_both_classes()
        encoder = Encoder.learn(
            summary, standardize=True, drop_first=features.drop_first
        )
        solve = {"newton": self._newton, "lbfgs": self._quasi_newton}[self.solver]
        result = solve(train, encoder, summary)
        if not result.converged:
            raise ConvergenceError(
                f"The fit did not converge in {result.iterations} iterations"
            )
        *weights, intercept = result.points[0].tolist()
        return LogisticModel(
            encoder, weights, intercept, float(result.losses[0]), result.iterations
        )

    def _newton(
        self, train: DataFrame, encoder: Encoder, summary: Summary
    ) -> OptimizationResult:
        n_params = len(encoder.input_names) + 1
        penalty_mask = np.append(np.ones(n_params - 1), 0.0)
        active_indices = {
            name: F.coalesce(index, F.lit(-1))
            for name, index in encoder.active().items()
        }
        design_df = train.select(
            "returned", *alias_columns(encoder.scaled()), *alias_columns(active_indices)
        )

        def compute_derivatives(points: np.ndarray) -> Derivatives:
            weights = points[0]
            partition_fn = partial(
                _compute_partition_derivatives,
                weights,
                len(encoder.centers),
                summary.balanced_weights(),
            )
            partial_sums = design_df.mapInArrow(
                partition_fn, "term bigint, amount double"
            )
            totals = (
                partial_sums.groupBy("term")
                .agg(F.sum("amount").alias("amount"))
                .toArrow()
            )
            sums = np.zeros(1 + n_params + n_params**2)
            sums[totals["term"].to_numpy()] = totals["amount"].to_numpy()
            hessian = sums[1 + n_params :].reshape(n_params, n_params)
            return Derivatives(
                loss=np.array([sums[0] + penalty_mask @ weights**2 / 2]),
                gradient=np.array([sums[1 : 1 + n_params] + penalty_mask * weights]),
                hessian=np.array([hessian + np.diag(penalty_mask)]),
            )

        with cached(design_df):
            initial_points = np.zeros((1, n_params))
            return minimize(
                compute_derivatives, initial_points, self.max_iterations, STEP_TOLERANCE
            )

    def _quasi_newton(
        self, train: DataFrame, encoder: Encoder, summary: Summary
    ) -> OptimizationResult:
        design_df = encoder.with_vectors(train).select(
            "features",
            F.col("returned").alias("label"),
            F.get(F.lit(list(summary.balanced_weights())), "returned").alias("weight"),
        )
        # Spark ML divides the loss by the total sample weight, which equals the row count.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / summary.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-12,
        ).fit(design_df)
        iterations = model.summary.totalIterations
        return OptimizationResult(
            points=np.array([[*model.coefficients, model.intercept]]),
            losses=np.array([model.summary.objectiveHistory[-1] * summary.n_rows]),
            iterations=iterations,
            converged=iterations < self.max_iterations,
        )


def _compute_partition_derivatives(
    weights: np.ndarray,
    n_numerics: int,
    class_weights: tuple[float, float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's loss, gradient and Hessian as sparse (index, value) entries.

    Each row has few active indicators, so their terms are accumulated by index and rows are never
    expanded to dense vectors.
    """
    n_params = len(weights)
    # An extra padding slot absorbs the terms for index -1, which means no active indicator.
    padded_weights = np.append(weights, 0.0)
    dense_indices = np.append(np.arange(n_numerics), n_params - 1)
    loss = 0.0
    gradient = np.zeros(n_params + 1)
    hessian = np.zeros((n_params + 1, n_params + 1))
    for batch in batches:
        label, *columns = (column.to_numpy() for column in batch.columns)
        dense_values = np.array([*columns[:n_numerics], np.ones(len(label))])
        active_indices = [
            np.where(idx < 0, n_params, n_numerics + idx)
            for idx in columns[n_numerics:]
        ]

        log_odds = weights[dense_indices] @ dense_values + sum(
            padded_weights[idx] for idx in active_indices
        )
        prob = np.exp(-np.logaddexp(0.0, -log_odds))
        row_weight = np.take(class_weights, label)
        row_grad = row_weight * (prob - label)
        row_hess = row_weight * prob * (1 - prob)
        loss += row_weight @ np.logaddexp(
            0.0, np.where(label == 1, -log_odds, log_odds)
        )
        gradient[dense_indices] += dense_values @ row_grad
        hessian[np.ix_(dense_indices, dense_indices)] += (
            weighted_values := dense_values * row_hess
        ) @ dense_values.T
        for idx in active_indices:
            gradient += np.bincount(idx, row_grad, n_params + 1)
            cross_terms = np.array(
                [np.bincount(idx, terms, n_params + 1) for terms in weighted_values]
            )
            hessian[dense_indices] += cross_terms
            hessian[:, dense_indices] += cross_terms.T
            for other_idx in active_indices:
                np.add.at(
                    hessian.ravel(), idx * np.int64(n_params + 1) + other_idx, row_hess
                )

    sums = np.concatenate(
        [[loss], gradient[:n_params], hessian[:n_params, :n_params].ravel()]
    )
    terms = np.flatnonzero(sums)
    yield pa.record_batch({"term": terms, "amount": sums[terms]})
