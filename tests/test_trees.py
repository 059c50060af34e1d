"""Tests for tree models: accuracy, reproducibility, exact Shapley values and feature importance."""

import itertools
import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.util import JavaMLReader
from pyspark.sql import Observation
from pyspark.sql import functions as F

from returnscope.evaluation.metrics import evaluate
from returnscope.models import encoding
from returnscope.models.encoding import FeatureSet, summarize
from returnscope.models.recipes import ORDER_MODEL
from returnscope.models.store import save_model
from returnscope.models.trees import PLAIN_FIT_ROWS_SETTING, Boosting, Forest
from returnscope.plans.modeling import explanations, training
from tests import brute_force
from tests.builders import append_rows, load, order
from tests.comparison import assert_same_rows

FEATURES = FeatureSet(("size", "price", "flat"), ("colour",))
LEARNERS = [
    Forest(n_trees=3, min_leaf_rows=20),
    Boosting(n_trees=3, depth=4, learning_rate=0.3),
]


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(400):
        size = rng.normal()
        price = rng.normal()
        colour = ["red", "blue", None][i % 3]
        returned = size + size * price + (colour == "red") + rng.normal() > 1
        rows.append((str(i), size, price, 1.0, colour, int(returned)))
    schema = "order_id string, size double, price double, flat double, colour string, returned int"
    return spark.createDataFrame(rows, schema).cache()


def fit(learner, train_df):
    return learner.fit(train_df, FEATURES, summarize(train_df, FEATURES))


def expected_output(nodes, node, inputs, coalition, is_boosted):
    """Return a tree's expected output conditioned on the features indexed by ``coalition``."""
    stats = node.impurityStats
    if node.leftChild < 0:
        return 2 * node.prediction if is_boosted else stats[1] / sum(stats)
    children = [nodes[node.leftChild], nodes[node.rightChild]]
    if node.split.featureIndex in coalition:
        goes_right = (
            inputs[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]
        )
        children = [children[goes_right]]
    outputs = [
        expected_output(nodes, child, inputs, coalition, is_boosted)
        for child in children
    ]
    weights = [
        c.impurityStats[0] if is_boosted else sum(c.impurityStats) for c in children
    ]
    return np.average(outputs, weights=weights)


def test_forest_grows_deep_trees_and_respects_max_rows(spark):
    noise_df = spark.range(8000).selectExpr(
        "string(id) AS order_id",
        *(f"rand({seed}) AS {name}" for seed, name in enumerate(FEATURES.numerics)),
        "'red' AS colour",
        "int(rand(9) < 0.3) AS returned",
    )
    forest = replace(ORDER_MODEL.candidates["forest"], n_trees=3)
    assert min(tree.depth for tree in fit(forest, noise_df).ensemble.trees) > 15
    capped_forest = fit(replace(forest, max_rows=200), noise_df).ensemble
    assert (
        3
        < max(tree.numNodes for tree in capped_forest.trees)
        < 2 * 250 / forest.min_leaf_rows
    )


def test_feature_vectors_are_sparse_and_match_dense_inputs(spark, examples):
    high_cardinality_df = examples.withColumn(
        "colour", F.expr("nullif(concat('é', order_id % 150), 'é0')")
    )
    encoder = fit(ORDER_MODEL.candidates["baseline"], high_cardinality_df).encoder
    df = encoder.with_vectors(high_cardinality_df.union(examples))
    for vector, inputs, colour in df.select(
        "features", encoder.inputs(), "colour"
    ).collect():
        active_names = [
            name for name, value in zip(encoder.input_names[3:], inputs[3:]) if value
        ]
        assert active_names == (
            [] if colour in ("red", "blue") else [f"colour_{colour or 'nan'}"]
        )
        assert len(vector.values) <= 4 and vector.toArray().tolist() == inputs


def test_low_cardinality_categories_are_indexed_without_hashing(examples, monkeypatch):
    encoder = fit(ORDER_MODEL.candidates["baseline"], examples).encoder
    df = examples.union(examples.withColumn("colour", F.lit("unseen")))
    expected = {"blue": 0, "red": 1, None: 2, "unseen": None}
    linear_lookup = encoder.active()["colour"]
    monkeypatch.setattr(encoding, "SEARCHED_VALUES", 0)
    hash_lookup = encoder.active()["colour"]
    assert "crc32" in str(hash_lookup) and "crc32" not in str(linear_lookup)
    for index_col in (linear_lookup, hash_lookup):
        assert set(df.select("colour", index_col).collect()) == set(expected.items())


@pytest.mark.parametrize("job", [training.forest_scores, training.boosted_scores])
def test_fit_is_independent_of_file_layout_and_holdout_orders(
    spark, tiny, data, few_trees, job
):
    rows = load(tiny, "labeled_orders").to_pylist()[::-1]
    train_rows = [
        row for row in rows if row["order_date"] and row["order_date"].year <= 2019
    ]
    append_rows(data, "labeled_orders", train_rows[::2])
    append_rows(data, "labeled_orders", train_rows[1::2])
    assert_same_rows(job(spark, data), job(spark, tiny).filter("split = 'train'"))


def test_explanation_jobs_cover_all_validation_orders(spark, tiny, few_trees):
    n_orders = len(
        brute_force.build_training_examples(tiny).query("split == 'validation'")
    )
    shap_df = explanations.tree_shapley_attribution(spark, tiny)
    assert_same_rows(
        shap_df.groupBy("scope").count(), [("order", 8 * n_orders), ("overall", 15)]
    )
    importance_df = explanations.permutation_importance(spark, tiny).select(
        "feature", "n_orders"
    )
    assert_same_rows(
        importance_df, [(name, n_orders) for name in brute_force.FEATURES.names]
    )


def test_split_gains_identify_signal_and_reuse_saved_model(
    spark, data, warehouse, few_trees
):
    def make_order(n: int) -> dict:
        fields = {"segment": ["Firm", "Home", "Club"][n % 3], "total_quantity": n % 7}
        return order(str(n), str(n), "2019-01-01", returned=int(n % 3 == 0), **fields)

    append_rows(data, "labeled_orders", [make_order(n) for n in range(210)])
    job = explanations.split_gain_importance
    gains = dict(job(spark, data, warehouse.root, candidate="boosted").collect())
    assert gains == pytest.approx(
        dict.fromkeys(brute_force.FEATURES.names, 0) | {"segment": 1}
    )
    with mock.patch.object(Boosting, "fit", side_effect=AssertionError):
        assert (
            dict(job(spark, data, warehouse.root, candidate="boosted").collect())
            == gains
        )


def test_forest_scores_in_session_with_observed_metrics(examples):
    examples.observe(Observation(), F.count("size")).collect()
    assert len(fit(LEARNERS[0], examples).score(examples).collect()) == 400


@pytest.mark.parametrize("learner", LEARNERS, ids=["forest", "boosted"])
def test_split_gains_do_not_load_trees_on_driver(examples, warehouse, learner):
    with mock.patch.object(JavaMLReader, "load", side_effect=AssertionError):
        model = save_model(warehouse, "model", fit(learner, examples), FEATURES).model
        importances = model.trees.gain_shares()
    expected = model.ensemble.featureImportances
    assert importances == pytest.approx(
        dict(zip(expected.indices, expected.values)), abs=1e-12
    )


def assert_scores_match_spark_ml(model, ensemble, df):
    scored_df = model.score(df).withColumnRenamed("probability", "ours")
    rows = ensemble.transform(model.encoder.with_vectors(scored_df)).collect()
    np.testing.assert_allclose(
        [r.ours for r in rows], [r.probability[1] for r in rows], atol=1e-12
    )


@pytest.mark.parametrize(
    "learner", [Forest(n_trees=4), LEARNERS[1]], ids=["forest", "boosted"]
)
def test_arrow_batch_scoring_matches_spark_ml(examples, learner):
    model = fit(learner, examples)
    edge_df = examples.withColumns(
        {"colour": F.lit("unseen"), "price": F.lit(math.nan)}
    )
    assert_scores_match_spark_ml(model, model.ensemble, examples.union(edge_df))
    assert (
        "ArrowEvalPython"
        in model.score(edge_df)._jdf.queryExecution().executedPlan().toString()
    )


def test_forest_trains_trees_in_batches_on_large_input(examples, configure):
    configure({PLAIN_FIT_ROWS_SETTING: "100"})
    original_fit = RandomForestClassifier.fit
    with mock.patch.object(
        RandomForestClassifier, "fit", autospec=True, side_effect=original_fit
    ) as mock_fit:
        model = fit(Forest(n_trees=12, min_leaf_rows=5), examples)
    estimators = [call.args[0] for call in mock_fit.call_args_list]
    assert sorted(rf.getNumTrees() for rf in estimators) == [2, 5, 5]
    assert {(rf.getMaxDepth(), rf.getMinInstancesPerNode()) for rf in estimators} == {
        (30, 5)
    }
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in model.ensemble.trees})
        == 12
    )
    assert_scores_match_spark_ml(model, model.ensemble, examples)


def test_boosting_on_binned_features_matches_spark_ml(examples, configure):
    learner = Boosting(n_trees=12, depth=2, learning_rate=0.3)
    reference_model = fit(learner, examples)
    configure({PLAIN_FIT_ROWS_SETTING: "100"})
    with mock.patch.object(GBTClassifier, "fit", side_effect=AssertionError):
        model = fit(learner, examples)
    assert_scores_match_spark_ml(model, reference_model.ensemble, examples)
    assert_scores_match_spark_ml(model, model.ensemble, examples)
    assert model.trees.gain_shares() == pytest.approx(
        reference_model.trees.gain_shares()
    )


def test_boosting_on_binned_features_subsamples_independently_of_partitioning(
    examples, configure
):
    configure({PLAIN_FIT_ROWS_SETTING: "100"})
    learner = replace(LEARNERS[1], row_share=0.5, feature_share=0.5)
    trees, repartitioned_trees = (
        fit(learner, df).trees for df in (examples, examples.repartition(3))
    )
    assert_same_rows(trees.nodes(), repartitioned_trees.nodes())
    sample_sizes = {
        row.nodeData.rawCount
        for row in trees.records().filter("nodeData.id = 0").collect()
    }
    assert len(sample_sizes) > 1 and all(160 < size < 240 for size in sample_sizes)


@pytest.mark.slow
def test_full_ensemble_roc_auc_is_comparable_to_logistic_regression(spark, data_root):
    def compute_roc_auc(job):
        scored_df = job(spark, str(data_root / "sf0.1")).withColumn(
            "score", F.col("probability")
        )
        return (
            evaluate(scored_df.filter("split = 'validation'"), ["split"])
            .first()
            .roc_auc
        )

    min_roc_auc = compute_roc_auc(training.logistic_scores) - 0.03
    assert compute_roc_auc(training.forest_scores) >= min_roc_auc
    assert compute_roc_auc(training.boosted_scores) >= min_roc_auc
