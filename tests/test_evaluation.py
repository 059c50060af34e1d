"""Tests for evaluation metrics, threshold selection, approximate AUC and recalibration."""

import math

import numpy as np
import pytest

from returnscope.evaluation.estimates import estimate_auc_with_error_bounds
from returnscope.plans.scorers import score_log
from returnscope.sources.tables import read_table
from tests import brute_force
from tests.builders import append_rows, load, make_score_rows
from tests.comparison import assert_same_rows, run_definition

EXAMPLE_SCORES = [
    (0.9, 1),
    (0.5, 1),
    (0.5, 0),
    (0.5, 0),
    (0.15, 1),
    (0.1, 0),
    (None, 1),
]


def test_metrics_match_hand_computed_values(spark, data):
    append_rows(
        data,
        "score_log",
        make_score_rows("m", "test", EXAMPLE_SCORES)
        + make_score_rows("quiet", "test", [(0.1, 0)]),
    )
    brier = (0.01 + 3 * 0.25 + 0.85**2 + 0.01) / 6
    expected = [
        (
            "m",
            "test",
            6,
            2,
            2,
            1,
            1,
            0.5,
            0.5,
            2 / 3,
            4 / 7,
            brier,
            6 / 9,
            (1 + 2 / 4 + 3 / 5) / 3,
        ),
        ("quiet", "test", 1, 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, 0.01, None, None),
    ]
    assert_same_rows(score_log.scorer_comparison(spark, data), expected)


def test_breaks_ties_by_model_name_and_lowest_threshold(spark, data, warehouse):
    rows = make_score_rows("b", "validation", EXAMPLE_SCORES) + make_score_rows(
        "a", "validation", EXAMPLE_SCORES
    )
    rows += make_score_rows("a", "test", [(0.15, 0), (0.1, 1)]) + make_score_rows(
        "b", "test", [(0.9, 1), (0.1, 0)]
    )
    append_rows(
        data,
        "score_log",
        rows + make_score_rows("c", "validation", [(0.42, 1), (0.42, 0)]),
    )
    locked_df = score_log.select_and_lock(spark, data, warehouse.root)
    expected = [("validation", "a", 0.15, 3), ("test", "a", 0.15, 0)]
    assert_same_rows(locked_df.select("split", "model", "threshold", "tp"), expected)
    selection = warehouse.read_note("scorer_selection")
    assert selection == {"selected_model": "a", "locked_threshold": 0.15}
    best_threshold_df = score_log.threshold_sweep(spark, data).where(
        "is_best AND model = 'c'"
    )
    assert best_threshold_df.first().threshold == 0.05


def test_no_scorer_qualifies_without_both_classes(spark, data):
    append_rows(
        data,
        "score_log",
        make_score_rows("a", "validation", [(0.9, 1)])
        + make_score_rows("a", "test", EXAMPLE_SCORES),
    )
    assert score_log.select_and_lock(spark, data).isEmpty()
    assert score_log.review_queue(spark, data).isEmpty()


def test_calibration_bins_include_upper_bound(spark, data):
    expected_bins = {0.0: 0, 0.1: 0, 0.1000001: 1, 0.3: 2, 0.6: 5, 0.7: 6, 1.0: 9}
    append_rows(
        data,
        "score_log",
        [
            row
            for s in expected_bins
            for row in make_score_rows(str(s), "test", [(s, 0)])
        ],
    )
    calibration_df = score_log.calibration_bins(spark, data)
    assert_same_rows(
        calibration_df.select("mean_score", "bin_no"), expected_bins.items()
    )


def test_approx_ranking_metrics_are_within_tolerance(spark, small):
    exact = (
        run_definition(small, "scorer_comparison")
        .set_index(["model", "split"])
        .sort_index()
    )
    estimates = score_log.approx_ranking_metrics(spark, small).toPandas()
    estimates = estimates.set_index(["model", "split"]).sort_index()
    assert estimates["n_scored"].equals(exact["n_scored"])
    assert estimates["n_returns"].equals(exact["tp"] + exact["fn"])
    np.testing.assert_allclose(estimates["roc_auc"], exact["roc_auc"], atol=0.002)
    np.testing.assert_allclose(estimates["pr_auc"], exact["pr_auc"], atol=0.01)


def test_auc_error_bounds_and_tolerances_hold_for_clustered_scores(spark, data):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=400)
    signal = labels + rng.normal(size=400)
    for scale in (1e-9, 1e-3, 1e-1):
        pairs = zip((0.4 + scale * signal).tolist(), labels.tolist())
        append_rows(data, "score_log", make_score_rows(str(scale), "test", pairs))
    roc_auc = brute_force.roc_auc(labels, signal)
    pr_auc = brute_force.average_precision(labels, signal)

    for row in estimate_auc_with_error_bounds(
        read_table(spark, data, "score_log"), ["model"]
    ).collect():
        assert abs(row.roc_auc - roc_auc) <= row.roc_error
        assert abs(row.pr_auc - pr_auc) <= row.pr_error
    estimates = score_log.approx_ranking_metrics(spark, data).collect()
    assert [row.roc_auc for row in estimates] == pytest.approx([roc_auc] * 3, abs=0.002)
    assert [row.pr_auc for row in estimates] == pytest.approx([pr_auc] * 3, abs=0.01)


def test_recalibration_converges_to_maximum_likelihood(spark, small):
    scores = load(small, "score_log").to_pandas().dropna()
    clipped = scores["score"].clip(1e-6, 0.999999)
    scores["x"] = np.log(clipped / (1 - clipped))
    calibrations = score_log.recalibrate_scores(spark, small).dropna().collect()
    assert len(calibrations) == 4
    for row in calibrations:
        model_scores = scores[scores["model"] == row.model]
        error = (
            1 / (1 + np.exp(-row.slope * model_scores["x"] - row.intercept))
            - model_scores["returned"]
        )
        is_test = model_scores["split"] == "test"
        gradient = [error[~is_test].sum(), (error * model_scores["x"])[~is_test].sum()]
        assert gradient == pytest.approx([0, 0], abs=1e-7)
        assert (row.n_validation, row.n_test) == ((~is_test).sum(), is_test.sum())
        raw_error = model_scores["score"] - model_scores["returned"]
        assert row.brier_before == pytest.approx((raw_error[is_test] ** 2).mean())
        assert row.brier_after == pytest.approx((error[is_test] ** 2).mean())


def test_recalibration_on_degenerate_scorers(spark, data):
    samples = {
        "one class": [(0.2, 0), (0.3, 0)],
        "separated": [(0.2, 1), (0.3, 0)],
        "weakly separated": [(0.2, 0), (0.3, 0), (0.3, 1), (0.4, 1)],
        "one level": [(0.0, 1), (1e-9, 0), (0.0, 0)],
        "narrow": [(0.5, 0), (0.5, 1), *[(0.5 + 1e-9, 1)] * 3, (0.5 + 1e-9, 0)],
    }
    rows = [
        row
        for model, pairs in samples.items()
        for row in make_score_rows(model, "validation", pairs)
    ]
    append_rows(
        data, "score_log", rows + make_score_rows("test only", "test", EXAMPLE_SCORES)
    )
    coefficients = {
        row.model: row[3:5]
        for row in score_log.recalibrate_scores(spark, data).collect()
    }
    assert coefficients.pop("one level") == pytest.approx((0, math.log(1 / 2)))
    assert coefficients.pop("narrow") == pytest.approx(
        (math.log(3) / 4e-9, 0), rel=1e-6, abs=1e-6
    )
    assert coefficients == dict.fromkeys(
        ["one class", "separated", "weakly separated"], (None, None)
    )


def test_recalibration_converges_on_nearly_separable_classes(spark, data):
    overlaps = (1e-2, 1e-5, 1e-9, 1e-13)
    for overlap in overlaps:
        pairs = [
            (0.0, 0),
            *[(0.3, 0)] * 50,
            (0.4, 1),
            (0.4 + overlap, 0),
            (0.41, 1),
            (1.0, 1),
        ]
        append_rows(
            data, "score_log", make_score_rows(str(overlap), "validation", pairs)
        )
    slope_by_model = dict(
        score_log.recalibrate_scores(spark, data).select("model", "slope").collect()
    )
    slopes = [slope_by_model[str(overlap)] for overlap in overlaps]
    assert 0 < slopes[0] and slopes == sorted(slopes) and math.isfinite(slopes[-1])
