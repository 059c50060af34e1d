"""Fit the return models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from returnscope.evaluation.selection import best_threshold, sweep_thresholds
from returnscope.jobs import job
from returnscope.models.base import score_examples
from returnscope.models.logistic import ConvergenceError
from returnscope.models.periods import N_FOLDS, SPLITS, TRAIN, VALIDATION, filter_splits
from returnscope.models.recipes import ORDER_MODEL, PLACEMENT_MODEL, UNUSABLE, Recipe
from returnscope.models.store import SavedModel, load_model, save_model
from returnscope.models.training import outputs_of, selected_model, train_and_select
from returnscope.models.validation import cross_validate
from returnscope.operators.reshape import create_literal_dataframe
from returnscope.orders.database import OrderDatabase
from returnscope.plans.features.tables import placement_features_of
from returnscope.plans.modeling.preparation import read_examples
from returnscope.plans.quality.leakage import audit_features
from returnscope.plans.reports.database import class_distribution, stats_by_year
from returnscope.plans.reports.significance import compare_risk_groups
from returnscope.runtime.actions import run_concurrently
from returnscope.runtime.scratch import staged
from returnscope.runtime.warehouse import Warehouse

log = logging.getLogger(__name__)


@job
def logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the class-balanced logistic model on the training years and score every usable order.

    Writes the number of unusable orders to the metadata note ``unusable_orders``.
    """
    return _fit_and_score(
        "logistic", read_examples(spark, data_dir), Warehouse(spark, output_dir)
    )


@job
def forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the class-balanced random forest on the training years and score every usable order."""
    return _fit_and_score(
        "forest", read_examples(spark, data_dir), Warehouse(spark, output_dir)
    )


@job
def boosted_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit class-weighted boosted trees on the training years and score every usable order."""
    return _fit_and_score(
        "boosted", read_examples(spark, data_dir), Warehouse(spark, output_dir)
    )


@job
def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model and list every term with its scaling and coefficient.

    Writes the convergence status to the metadata note ``convergence`` and raises
    ``ConvergenceError`` if the fit did not converge.
    """
    warehouse = Warehouse(spark, output_dir)
    try:
        model = ORDER_MODEL.fit(
            "logistic", read_examples(spark, data_dir, through=TRAIN)
        )
    except ConvergenceError:
        warehouse.write_note("convergence", {"converged": False})
        raise
    convergence = {
        "converged": True,
        "iterations": model.iterations,
        "objective": model.objective,
    }
    warehouse.write_note("convergence", convergence)

    encoder = model.encoder
    terms = [
        {"feature": name, "center": center, "scale": encoder.scales[name]}
        for name, center in encoder.centers.items()
    ]
    terms += [
        {"feature": name, "category": value} for name, value in encoder.indicators
    ]
    terms += [{"feature": "intercept"}]
    defaults = {"center": 0.0, "scale": 1.0, "objective": model.objective}
    weights = [*model.coefficients, model.intercept]
    return create_literal_dataframe(
        spark,
        [
            defaults | term | {"coefficient": weight}
            for term, weight in zip(terms, weights)
        ],
        "feature string, category string, center double, scale double, "
        "coefficient double, objective double",
    )


@job
def cross_validate_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Check the logistic model's stability over time with expanding-window cross-validation.

    Uses the training years only. Writes per-fold results to the JSON report ``cross_validation``.
    """
    train = filter_splits(read_examples(spark, data_dir, through=TRAIN), TRAIN)
    folds = cross_validate(
        ORDER_MODEL.candidates["logistic"], ORDER_MODEL.features, train, n_folds
    )
    return Warehouse(spark, output_dir).write_json("cross_validation", folds)


@job
def train_select_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four candidates on the labelled orders, select the best and evaluate it.

    The decision threshold is fixed before testing. Writes the model with its candidate comparison,
    threshold sweep, cross-validation results, metrics and curves under ``order_model``.
    """
    examples = read_examples(spark, data_dir)
    return train_and_select(ORDER_MODEL, examples, Warehouse(spark, output_dir))


@job
def train_placement_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four candidates directly on the order database, select the best and evaluate it.

    The decision threshold is fixed before testing. Writes the model, its reports and a dataset
    profile under ``placement_model``.
    """
    warehouse = Warehouse(spark, output_dir)
    outputs = outputs_of(PLACEMENT_MODEL, warehouse)
    feature_table = placement_features_of(OrderDatabase.read(spark, data_dir))
    # Partition by split so each training or evaluation pass scans only the orders it needs.
    with staged(
        spark, PLACEMENT_MODEL.with_split(feature_table), ["split"]
    ) as staged_features:
        features = staged_features.drop("split")

        def write_dataset_reports() -> None:
            outputs.write_csv(
                "feature_audit", audit_features(PLACEMENT_MODEL, features)
            )
            outputs.write_json("dataset_stats", stats_by_year(features))
            outputs.write_json("risk_segments", compare_risk_groups(features))
            outputs.write_json("class_distribution", class_distribution(features))

        examples = staged_features.select(*PLACEMENT_MODEL.example_columns)
        candidates, _ = run_concurrently(
            spark,
            lambda: train_and_select(PLACEMENT_MODEL, examples, warehouse),
            write_dataset_reports,
        )
    return candidates


def load_or_select_best_model(
    recipe: Recipe, data_dir: str, warehouse: Warehouse
) -> SavedModel:
    """Load the best order or placement model, running model selection first if none is saved."""
    if not outputs_of(recipe, warehouse).has("model"):
        training_job = (
            train_placement_models
            if recipe is PLACEMENT_MODEL
            else train_select_evaluate
        )
        training_job(warehouse.spark, data_dir, warehouse.root)
    return selected_model(recipe, warehouse)


def serving_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, choice: str = "logistic"
) -> SavedModel:
    """Load the serving model, with its decision threshold tuned on the validation split.

    ``choice`` is 'logistic' or 'selected' (the best candidate). Trains the model if none is saved.
    """
    if choice == "selected":
        return load_or_select_best_model(ORDER_MODEL, data_dir, warehouse)
    if choice != "logistic":
        raise ValueError(f"The model must be 'logistic' or 'selected', not '{choice}'")
    if warehouse.has("serving_model"):
        return load_model(warehouse, "serving_model")
    examples = read_examples(spark, data_dir, through=VALIDATION)
    model = ORDER_MODEL.fit("logistic", examples)
    scores = score_examples(model, filter_splits(examples, VALIDATION), "split")
    threshold = best_threshold(sweep_thresholds(scores, ["split"]))
    return save_model(
        warehouse, "serving_model", model, ORDER_MODEL.features, threshold
    )


def _fit_and_score(
    candidate: str, examples: DataFrame, warehouse: Warehouse
) -> DataFrame:
    model, n_unusable = run_concurrently(
        warehouse.spark,
        lambda: ORDER_MODEL.fit(candidate, examples),
        filter_splits(examples, UNUSABLE).count,
    )
    log.info(
        "%d orders lack a date or a numeric feature and are not scored", n_unusable
    )
    warehouse.write_note("unusable_orders", {"n_unusable": n_unusable})
    scored = model.score(filter_splits(examples, *SPLITS))
    return scored.select("order_id", "split", "returned", "probability")
