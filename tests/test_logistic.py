"""Tests for logistic regression, cross-validation and attribution against an in-memory model."""

import numpy as np
import pandas as pd
import pytest

from returnscope.models.encoding import summarize
from returnscope.models.logistic import Logistic, ConvergenceError
from returnscope.models.periods import TRAIN, filter_splits, with_folds
from returnscope.plans.modeling import explanations, preparation, training
from tests import brute_force
from tests.brute_force import FEATURES, LocalLogistic
from tests.builders import append_rows, load, make_edge_case_orders, order
from tests.comparison import assert_same_rows, run_definition


@pytest.fixture(scope="module")
def orders(small):
    return brute_force.build_training_examples(small)


@pytest.fixture(scope="module")
def validation(orders):
    return orders.query("split == 'validation'")


@pytest.fixture(scope="module")
def local(orders):
    return LocalLogistic(orders.query("split == 'train'"))


def assert_top_contributions(attributions: pd.DataFrame, contributions: pd.DataFrame):
    key = contributions.index.name
    long_df = (
        contributions.rename_axis(columns="feature")
        .stack()
        .rename("amount")
        .reset_index()
    )
    sorted_df = long_df.assign(place=-long_df["amount"].abs()).sort_values(
        [key, "place", "feature"]
    )
    expected = sorted_df.groupby(key).head(8)
    actual = attributions.sort_values([key, "rank_no"])
    assert actual["rank_no"].tolist() == list(range(1, 9)) * len(contributions)
    assert actual["feature"].tolist() == expected["feature"].tolist()
    np.testing.assert_allclose(actual["contribution"], expected["amount"], atol=1e-6)
    directions = np.where(actual["contribution"] > 0, "increase", "decrease")
    assert (actual["direction"] == directions).all()


def test_coefficients_converge_to_reference_optimum(spark, small, local, warehouse):
    terms = training.logistic_coefficients(spark, small, warehouse.root).collect()
    weights = {
        (
            f"{feature}_{category or 'nan'}"
            if feature in FEATURES.categories
            else feature
        ): weight
        for feature, category, _, _, weight, _ in terms
    }
    assert weights == pytest.approx(
        {**local.coefficients, "intercept": local.intercept}, abs=1e-6
    )
    assert terms[0].objective == pytest.approx(local.objective, rel=1e-10)
    assert terms[0].scale == pytest.approx(local.train[terms[0].feature].std(ddof=0))
    convergence = warehouse.read_note("convergence")
    assert convergence["converged"] and convergence["iterations"] < 15


def test_scores_and_attributions_match_reference_on_edge_cases(spark, data):
    append_rows(data, "labeled_orders", make_edge_case_orders())
    orders = brute_force.build_training_examples(data)
    local = LocalLogistic(orders.query("split == 'train'"))
    scored = training.logistic_scores(spark, data).select("order_id", "probability")
    assert dict(scored.collect()) == pytest.approx(
        local.probability(orders).to_dict(), rel=1e-6
    )

    inputs = local.inputs(orders.query("split == 'validation'"))
    contributions = (inputs - inputs.mean()) * local.coefficients
    assert_top_contributions(
        explanations.local_attribution(spark, data).toPandas(), contributions
    )
    ranking = explanations.global_attribution(spark, data).drop("rank_no")
    expected = contributions.abs().mean().nlargest(15).to_dict()
    assert dict(ranking.collect()) == pytest.approx(expected, rel=1e-5)


def test_lbfgs_and_newton_find_same_optimum(spark, tiny):
    train = filter_splits(preparation.read_examples(spark, tiny), TRAIN)
    summary = summarize(train, FEATURES)
    newton = Logistic().fit(train, FEATURES, summary)
    lbfgs = Logistic(solver="lbfgs").fit(train, FEATURES, summary)
    assert lbfgs.objective == pytest.approx(newton.objective, rel=1e-7)
    assert lbfgs.coefficients == pytest.approx(newton.coefficients, abs=1e-3)


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_fit_raises_when_not_converged(spark, tiny, solver):
    train = filter_splits(preparation.read_examples(spark, tiny), TRAIN)
    with pytest.raises(ConvergenceError, match="in 2 iterations"):
        Logistic(2, solver).fit(train, FEATURES, summarize(train, FEATURES))


def test_scores_match_reference_with_over_1000_features(spark, data):
    rows = [row | {"region": row["order_id"]} for row in make_edge_case_orders(2200)]
    append_rows(data, "labeled_orders", rows)
    orders = brute_force.build_training_examples(data)
    local = LocalLogistic(orders.query("split == 'train'"))
    scored = training.logistic_scores(spark, data).select("order_id", "probability")
    assert len(local.coefficients) > 1000
    assert dict(scored.collect()) == pytest.approx(
        local.probability(orders).to_dict(), rel=1e-5
    )


def test_training_requires_both_classes(spark, data):
    rows = [order("A", "C", "2019-12-31"), order("B", "C", "2020-01-01", returned=1)]
    append_rows(data, "labeled_orders", rows)
    with pytest.raises(ValueError, match="0 of 1 usable training orders"):
        training.logistic_scores(spark, data)
    folds = training.cross_validate_logistic(spark, data)
    assert_same_rows(folds, [(fold, 1, 0, 0, None, None) for fold in (1, 2, 3)])


def test_scaling_handles_empty_and_constant_training_data(spark, data):
    append_rows(
        data, "labeled_orders", [order("V", "V", "2020-01-01", total_sales=3.1)]
    )
    assert preparation.standardized_features(spark, data).first()[2:] == (None,) * 13
    assert_same_rows(
        preparation.onehot_features(spark, data), [("V", "validation", 0, [], [])]
    )
    append_rows(
        data,
        "labeled_orders",
        [order(n, n, "2019-01-01", total_sales=0.1) for n in "ABC"],
    )
    scaled = preparation.standardized_features(spark, data).select(
        "order_id", "order_value"
    )
    assert dict(scaled.collect()) == {"A": 0.0, "B": 0.0, "C": 0.0, "V": 3.0}


def test_fold_boundaries_match_known_values(spark):
    df = spark.range(2007).selectExpr(
        "string(id) AS order_id", "date'2019-01-01' AS order_date"
    )
    fold_starts = with_folds(df).groupBy("test_fold").min("row_no")
    assert_same_rows(fold_starts, [(0, 1), (1, 505), (2, 1006), (3, 1507)])


def test_cross_validation_refits_each_fold(spark, small, local):
    fold_size, expected = len(local.train) // 4, []
    for fold in (1, 2, 3):
        start = len(local.train) - (4 - fold) * fold_size
        test_df = local.train[start : start + fold_size]
        probabilities = LocalLogistic(local.train[:start]).probability(test_df)
        pr_auc = brute_force.average_precision(test_df["returned"], probabilities)
        expected.append(
            (fold, start, fold_size, int(test_df["returned"].sum()), pr_auc)
        )
    mean = sum(fold[-1] for fold in expected) / 3
    assert_same_rows(
        training.cross_validate_logistic(spark, small), [(*f, mean) for f in expected]
    )


def test_global_attribution_ranks_mean_absolute_contributions(
    spark, small, local, validation
):
    inputs = local.inputs(validation)
    expected = ((inputs - inputs.mean()) * local.coefficients).abs().mean().nlargest(15)
    ranking = (
        explanations.global_attribution(spark, small).toPandas().sort_values("rank_no")
    )
    assert ranking["feature"].tolist() == expected.index.tolist()
    np.testing.assert_allclose(ranking["mean_abs_contribution"], expected, rtol=1e-5)


def test_local_attribution_sums_to_prediction(spark, small, local, validation):
    inputs = local.inputs(validation)
    df = explanations.local_attribution(spark, small).toPandas()
    assert_top_contributions(df, (inputs - inputs.mean()) * local.coefficients)
    np.testing.assert_allclose(
        df["base_value"], local.log_odds(validation).mean(), atol=1e-6
    )
    top_contribution_sum = df.groupby("order_id")["contribution"].transform("sum")
    log_odds = df["base_value"] + top_contribution_sum + df["other_contribution"]
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), df["probability"])


def test_attributions_are_empty_without_validation_orders(spark, data):
    rows = [order("A", "C", "2019-01-01"), order("B", "C", "2019-02-01", returned=1)]
    append_rows(data, "labeled_orders", rows)
    assert explanations.global_attribution(spark, data).isEmpty()
    assert explanations.local_attribution(spark, data).isEmpty()


def test_small_population_is_fully_sampled_without_duplicates(spark, data):
    append_rows(data, "labeled_orders", make_edge_case_orders())
    population = {
        row["order_id"]
        for row in make_edge_case_orders()
        if str(row["order_date"])[:4] == "2020"
    }
    assert_same_rows(
        preparation.validation_sample(spark, data).select("order_id"), zip(population)
    )


def test_validation_sample_is_representative_and_layout_independent(spark, small, data):
    raw_orders = load(small, "labeled_orders")
    append_rows(data, "labeled_orders", raw_orders.sort_by("total_sales"))
    append_rows(data, "labeled_orders", raw_orders.slice(4000))
    sampled_df = preparation.validation_sample(spark, small)
    assert_same_rows(preparation.validation_sample(spark, data), sampled_df)

    population = run_definition(small, "split_orders").query("split == 'validation'")
    sample = population[population["order_id"].isin(sampled_df.toPandas()["order_id"])]
    assert len(sample) == 400
    for get_group in (
        lambda df: df["returned"],
        lambda df: df["order_date"].dt.quarter,
    ):
        diffs = get_group(sample).value_counts(True) - get_group(
            population
        ).value_counts(True)
        assert (diffs.abs() < 0.1).all()
