"""Binning expressions for numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabeledBins:
    """Contiguous labeled bins with inclusive upper edges. The first also includes ``lowest``."""

    lowest: float
    upper_edges: dict[str, float]

    def label(self, value: Column) -> Column:
        """Return the label of the bin containing ``value``, or null if there is none."""
        label = F.when(value < self.lowest, F.lit(None))
        for name, edge in self.upper_edges.items():
            label = label.when(value <= edge, name)
        return label

    def position(self, label: Column) -> Column:
        """Return the label's 1-based position in ascending bin order, for sorting."""
        return F.array_position(F.lit(list(self.upper_edges)), label)


# Bins and display labels for return rate reports.
DISCOUNT_BINS = LabeledBins(
    -0.01, {"0%": 0.0, "0–20%": 0.2, "20–40%": 0.4, ">40%": 1.0}
)
VALUE_BINS = LabeledBins(
    -0.01, {"≤$50": 50.0, "$50–150": 150.0, "$150–400": 400.0, ">$400": math.inf}
)


def bin_index(value: Column, edges: Sequence[float], *, inclusive: bool) -> Column:
    """Count the ascending ``edges`` below a non-null value, or at or below it if ``inclusive``."""
    index_expr = F.when(F.lit(False), 0)
    for index, edge in enumerate(edges):
        index_expr = index_expr.when(
            value < edge if inclusive else value <= edge, index
        )
    return index_expr.otherwise(len(edges))
