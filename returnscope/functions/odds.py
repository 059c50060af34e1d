"""Conversions between probabilities and log-odds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column, epsilon: float) -> Column:
    """Convert a non-null probability to log-odds after clipping to ``[epsilon, 1 - epsilon]``."""
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return F.log(clipped / (1 - clipped))


def softplus(log_odds: Column) -> Column:
    """Compute ``log(1 + exp(x))``, the log loss of a negative example, without overflow."""
    return F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
