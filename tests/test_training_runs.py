"""Tests for model selection and end-to-end training runs."""

from dataclasses import replace

import pytest
from returnscope.plans.modeling import training
from returnscope.plans.refresh import runs
from tests.builders import append_rows, load, order
from tests.comparison import assert_same_rows, query

TEST_METRIC_COLUMNS = ["test_roc_auc", "test_pr_auc", "test_f1", "test_brier_score"]


def test_selects_baseline_when_validation_set_is_empty(spark, data, few_trees):
    rows = [
        order(name, name, "2019-01-01", returned=int(name == "A")) for name in "ABCD"
    ]
    append_rows(data, "labeled_orders", rows)
    result_df = training.train_select_evaluate(spark, data)
    assert_same_rows(
        result_df.select("n_train", "n_validation", "pr_auc"), [(4, 0, None)] * 4
    )
    selected_df = result_df.filter("selected").select(
        "model", "locked_threshold", "test_f1"
    )
    assert_same_rows(selected_df, [("baseline", 0.05, None)])
