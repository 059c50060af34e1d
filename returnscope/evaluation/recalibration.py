"""Platt scaling: calibrate each model's risk scores to probabilities with a linear fit in log-odds.

All models are fitted together, so each iteration is one grouped aggregation regardless of how many
models there are.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from returnscope.evaluation.metrics import class_counts
from returnscope.functions.odds import logit, sigmoid, softplus
from returnscope.operators.newton import Derivatives, minimize
from returnscope.operators.reshape import create_literal_dataframe
from returnscope.runtime.actions import collect_bounded
from returnscope.runtime.scratch import cached

SCORE_MARGIN = 1e-6
MAX_SCORERS = 100_000
MAX_ITERATIONS = 200


def calibrated_probability() -> Column:
    """Compute a row's calibrated probability from its ``score``, ``slope`` and ``intercept``."""
    return sigmoid(
        F.col("slope") * logit(F.col("score"), SCORE_MARGIN) + F.col("intercept")
    )


def fit_calibration_params(scored: DataFrame) -> DataFrame:
    """Fit each model's ``slope`` and ``intercept`` by maximum likelihood.

    Both are null if no finite optimum exists. The result has at most ``MAX_SCORERS`` rows.
    """
    x = logit(F.col("score"), SCORE_MARGIN).alias("x")
    with cached(scored.groupBy("model", x).agg(*class_counts())) as score_counts:
        model_stats = collect_bounded(
            _summarize_score_ranges(score_counts), MAX_SCORERS, "scorers"
        )
        params_by_model = {
            stats["model"]: _fit_constant_calibration(stats) for stats in model_stats
        }
        if overlapping := [stats for stats in model_stats if _classes_overlap(stats)]:
            params_by_model.update(
                _fit_logistic_calibrations(score_counts, overlapping)
            )
    records = [{"model": model, **params} for model, params in params_by_model.items()]
    return create_literal_dataframe(
        scored.sparkSession, records, "model string, slope double, intercept double"
    )


def _summarize_score_ranges(score_counts: DataFrame) -> DataFrame:
    """Return each model's class counts and the range of ``x``, overall and per class."""
    x_by_class = {"all": F.col("x")} | {
        c: F.when(F.col(c) > 0, F.col("x")) for c in ("pos", "neg")
    }
    return score_counts.groupBy("model").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        *(F.min(x).alias(f"{name}_min") for name, x in x_by_class.items()),
        *(F.max(x).alias(f"{name}_max") for name, x in x_by_class.items()),
    )


def _fit_constant_calibration(stats: Row) -> dict:
    """Return an intercept-only fit if both classes share one constant score, otherwise ``{}``."""
    if stats.pos and stats.neg and stats.all_min == stats.all_max:
        return {"slope": 0.0, "intercept": float(np.log(stats.pos / stats.neg))}
    return {}


def _classes_overlap(stats: Row) -> bool:
    """Return whether the classes are not even weakly separable, so a finite optimum exists."""
    has_both_classes = stats.pos > 0 and stats.neg > 0
    return (
        has_both_classes
        and stats.pos_min < stats.neg_max
        and stats.neg_min < stats.pos_max
    )


def _fit_logistic_calibrations(
    score_counts: DataFrame, model_stats: list[Row]
) -> dict[str, dict]:
    """Fit on ``x`` rescaled to [-1, 1] per model, which keeps narrow ranges well conditioned."""
    scalings = [
        {
            "model": stats.model,
            "middle": (stats.all_max + stats.all_min) / 2,
            "span": (stats.all_max - stats.all_min) / 2,
        }
        for stats in model_stats
    ]
    initial_params = np.array(
        [[np.log(stats.pos / stats.neg), 0.0] for stats in model_stats]
    )
    result = minimize(
        lambda params: _compute_derivatives(score_counts, scalings, params),
        initial_params,
        MAX_ITERATIONS,
        1e-6,
    )
    if not result.converged:
        raise RuntimeError(
            f"Recalibration did not converge in {MAX_ITERATIONS} iterations"
        )
    return {
        scaling["model"]: {
            "slope": slope / scaling["span"],
            "intercept": intercept - slope * scaling["middle"] / scaling["span"],
        }
        for scaling, (intercept, slope) in zip(scalings, result.points.tolist())
    }


def _compute_derivatives(
    score_counts: DataFrame, scalings: list[dict], params: np.ndarray
) -> Derivatives:
    model_params = create_literal_dataframe(
        score_counts.sparkSession,
        [
            {**scaling, "index": index, "height": intercept, "tilt": slope}
            for index, (scaling, (intercept, slope)) in enumerate(
                zip(scalings, params.tolist())
            )
        ],
        "model string, middle double, span double, index int, height double, tilt double",
    )
    x_scaled = (F.col("x") - F.col("middle")) / F.col("span")
    log_odds = F.col("height") + F.col("tilt") * x_scaled
    pos = F.col("pos")
    neg = F.col("neg")
    prob = sigmoid(log_odds)
    loss = pos * softplus(-log_odds) + neg * softplus(log_odds)
    residual = (pos + neg) * prob - pos
    weight = (pos + neg) * prob * (1 - prob)
    terms = [
        loss,
        residual,
        residual * x_scaled,
        weight,
        weight * x_scaled,
        weight * x_scaled * x_scaled,
    ]
    aggregated = (
        score_counts.join(F.broadcast(model_params), "model")
        .groupBy("index")
        .agg(*map(F.sum, terms))
    )
    sums = np.array(sorted(aggregated.collect()))[:, 1:]
    return Derivatives(sums[:, 0], sums[:, 1:3], sums[:, [[3, 4], [4, 5]]])
