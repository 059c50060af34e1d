"""Tests that average precision stays exact when non-returned orders are pre-aggregated."""

import numpy as np
import pandas as pd
import pytest

from returnscope.evaluation import precision
from tests import brute_force


def test_average_precision_ranks_only_positive_class_scores(spark, monkeypatch):
    monkeypatch.setattr(precision, "ROWS_PER_RANGE", 200)
    rng = np.random.default_rng(2)
    scores = rng.random(1000).round(3)
    returned = (rng.random(1000) < scores / 8).astype(int)
    pdf = pd.DataFrame({"model": "one", "returned": returned, "score": scores})
    scored = spark.createDataFrame(pdf)
    assert precision.merge_class_counts(scored, "model").count() <= returned.sum() + 5
    expected = pytest.approx(
        brute_force.average_precision(pdf["returned"], pdf["score"])
    )
    assert tuple(precision.average_precision_by_key(scored, "model").first()) == (
        "one",
        1000,
        expected,
    )
