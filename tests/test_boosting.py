"""Tests for gradient boosting on binned features: histogram sums and block persistence."""

from unittest import mock

import numpy as np
import pytest
from pyspark import RDD

from returnscope.models import boosting
from returnscope.models.boosting import Booster, Split
from returnscope.models.encoding import FeatureSet, summarize
from returnscope.models.trees import PLAIN_FIT_ROWS_SETTING, Boosting


@pytest.mark.parametrize("dense_share", [0.0, 1.0], ids=["left_in", "picked_out"])
def test_histograms_include_only_sampled_rows_in_requested_nodes(
    monkeypatch, dense_share
):
    monkeypatch.setattr(boosting, "DENSE_SHARE", dense_share)
    rng, n = np.random.default_rng(3), 5000
    size_bins = rng.integers(4, size=n, dtype=np.uint8)
    town_codes = rng.integers(301, size=n, dtype="u2")
    labels = rng.integers(2, size=n, dtype=np.uint8)
    margins = rng.normal(size=n)
    splits = [Split(0, 1, 0, 2, 3), Split(1, 3, 1, 299, 299)]
    node_values = rng.normal(size=5)
    booster = Booster([np.arange(3.0)], [300], (1.0, 3.0), 3, 0.9, 1.0, 42)
    block = ((7,), [size_bins, town_codes], labels, margins)
    (histograms,) = booster._sums(
        [(splits, node_values), ([], node_values[:1])], 2, splits, [4, 2], [block]
    )

    nodes = np.where(size_bins >= 2, 2, np.where(town_codes == 299, 4, 3))
    is_sampled = np.random.default_rng([7, 2, 1]).random(n, np.float32) < 0.9
    exponents = np.where(labels, 2, -2) * (
        margins + node_values[nodes] + node_values[0]
    )
    residuals = np.where(labels, 3, -1) * 4 / (1 + np.exp(exponents))
    for node, node_histograms in zip([4, 2], histograms, strict=True):
        for weights, actual in zip(
            [1 - labels, labels, residuals], node_histograms, strict=True
        ):
            node_weights = weights * (is_sampled & (nodes == node))
            expected = [
                *np.bincount(size_bins, node_weights, 4),
                *np.bincount(town_codes, node_weights, 301),
            ]
            np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_blocks_are_persisted_deserialized_across_passes(spark, configure):
    configure({PLAIN_FIT_ROWS_SETTING: "10"})
    columns = (
        "string(id) AS order_id",
        "double(id % 7) AS size",
        "int(id % 3 = 0) AS returned",
    )
    train_df = spark.range(60).selectExpr(*columns)
    features = FeatureSet(("size",), ())
    estimator = Boosting(
        n_trees=boosting.TREES_PER_UPDATE + 1, depth=1, learning_rate=0.3
    )
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as mock_persist:
        estimator.fit(train_df, features, summarize(train_df, features))
    storage_levels = [call.args[1] for call in mock_persist.call_args_list]
    assert len(storage_levels) == 2 and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
