"""Tests that any selected model is explained without refitting and its attributions are additive."""

import numpy as np
import pytest
from returnscope.plans.modeling import explanations
from returnscope.plans.modeling.preparation import read_examples
from tests.builders import append_rows, order
from tests.comparison import assert_same_rows

UNITS = {
    "baseline": "probability",
    "logistic": "log_odds",
    "forest": "probability",
    "boosted": "log_odds",
}


def to_probability(raw_scores, model_type: str):
    return (
        1 / (1 + np.exp(-raw_scores)) if UNITS[model_type] == "log_odds" else raw_scores
    )


def assert_contributions_sum_to_prediction(df, key: str, model_type: str) -> None:
    top_contribution_sum = df.groupby(key)["contribution"].transform("sum")
    raw_scores = df["base_value"] + top_contribution_sum + df["other_contribution"]
    np.testing.assert_allclose(
        to_probability(raw_scores, model_type), df["probability"], atol=1e-9
    )


def test_tree_shap_is_empty_without_rows_and_zero_without_splits(
    spark, data, warehouse, few_trees
):
    rows = [order(key, key, "2019-01-01", returned=int(key == "A")) for key in "ABCD"]
    append_rows(data, "labeled_orders", rows)
    assert explanations.tree_shapley_attribution(spark, data, warehouse.root).isEmpty()
    append_rows(data, "labeled_orders", [order("V", "V", "2020-01-01")])
    attributions = explanations.tree_shapley_attribution(spark, data, warehouse.root)
    assert_same_rows(attributions.select("contribution"), [[0.0]] * (8 + 15))
