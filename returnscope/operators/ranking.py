"""Top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``rank_no``.

    Each task keeps only its local top ``k``, and the window processes at most ``k`` rows.
    """
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
