"""Expressions for order-return counts, rates and percentages."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Prior(NamedTuple):
    """Pseudo-counts that smooth small-sample return rates away from 0 and 1."""

    returns: int
    orders: int


# The prior for model training, and a stronger one for market-level reporting.
TRAINING_PRIOR = Prior(returns=1, orders=7)
MARKET_PRIOR = Prior(returns=50, orders=300)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from counts, rounded half up to two decimal places.

    Uses integer division because floating-point error can round an exact half the wrong way.
    """
    basis_points = F.call_function(
        "div", numerator * 20_000 + denominator, F.nullif(denominator * 2, F.lit(0))
    )
    return basis_points / 100.0


def smoothed_rate(returns: str, orders: str, prior: Prior = TRAINING_PRIOR) -> Column:
    """Compute the return rate, smoothed with the pseudo-counts in ``prior``."""
    return (F.col(returns) + prior.returns) / (F.col(orders) + prior.orders)


def return_counts(orders: str = "n_orders", returns: str = "n_returns") -> list[Column]:
    """Build aggregate expressions that count total orders and returned orders."""
    return [
        F.count("*").alias(orders),
        F.count_if(F.col("returned") == 1).alias(returns),
    ]


def return_rate() -> Column:
    """Build an aggregate expression for the return rate, which is null if there are no orders."""
    return F.avg("returned").alias("return_rate")


def format_yes_no(flag_col: str) -> Column:
    """Format a 0/1 flag as "No" or "Yes" for display."""
    return F.when(F.col(flag_col) == 1, "Yes").otherwise("No")
