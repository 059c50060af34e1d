"""Explain the selected models, and the order model's candidates on the validation year.

These jobs attribute model scores to features; they do not identify the causes of returns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.literals import array_literal
from returnscope.jobs import job
from returnscope.models.attribution import Explanation
from returnscope.models.periods import TRAIN, VALIDATION, filter_splits
from returnscope.models.recipes import ORDER_MODEL, PLACEMENT_MODEL
from returnscope.models.store import SavedModel, load_model, save_model
from returnscope.models.trees import SEED
from returnscope.models.validation import permutation_losses
from returnscope.operators.ranking import top_ranked
from returnscope.operators.reshape import create_literal_dataframe
from returnscope.orders.database import OrderDatabase
from returnscope.plans.features.tables import placement_features_of
from returnscope.plans.modeling.preparation import read_examples
from returnscope.plans.modeling.training import load_or_select_best_model
from returnscope.runtime.scratch import materialize
from returnscope.runtime.warehouse import Warehouse

TREE_CANDIDATES = ("forest", "boosted")


@job
def explain_selected_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute global and per-order attributions for the selected model on the validation year.

    Rows with ``scope`` 'order' hold each order's eight largest contributions; 'overall' rows hold
    the 15 largest mean absolute contributions. Runs model selection first if ``output_dir`` has no
    selected model. Writes ``selected_by_order``, and ``selected_overall`` as JSON and CSV.
    """
    warehouse = Warehouse(spark, output_dir)
    saved_model = load_or_select_best_model(ORDER_MODEL, data_dir, warehouse)
    validation = filter_splits(
        read_examples(spark, data_dir, through=VALIDATION), VALIDATION
    )
    explanation = Explanation(saved_model, validation, "order_id", centered=True)
    by_order = explanation.by_row("customer_id", "order_date", "returned")
    attributions = _union_scopes(
        warehouse.write("selected_by_order", by_order),
        publish_ranking(explanation, warehouse, "selected_overall"),
    )
    keys = ("scope", "order_id", "rank_no")
    return attributions.select(
        *keys, *_metadata_columns(explanation), *attributions.drop(*keys).columns
    )


@job
def placement_global_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all placement model inputs by mean absolute contribution across the order database.

    Includes orders from any year with a date and no null numeric features. Runs model selection
    first if ``output_dir`` has no selected model. Writes the table ``placement_attribution``.
    """
    warehouse = Warehouse(spark, output_dir)
    saved_model = load_or_select_best_model(PLACEMENT_MODEL, data_dir, warehouse)
    features = placement_features_of(OrderDatabase.read(spark, data_dir))
    is_usable = F.col("order_date").isNotNull() & PLACEMENT_MODEL.features.is_complete(
        features
    )
    orders = materialize(
        features.filter(is_usable).select("order_id", *saved_model.features)
    )
    explanation = Explanation(saved_model, orders, "order_id", centered=True)
    terms = saved_model.model.encoder.terms
    term = F.get(
        array_literal(terms, "array<struct<feature string, category string>>"), "input"
    )
    metric = "mean_abs_contribution"
    attributions = (
        explanation.mean_effects().withColumn("term", term).select("term.*", metric)
    )
    sort_keys = [F.desc(metric), F.col("feature"), F.asc_nulls_last("category")]
    ranked = top_ranked(attributions, sort_keys, len(terms))
    columns = (
        "feature",
        "category",
        "rank_no",
        *_metadata_columns(explanation),
        metric,
    )
    return warehouse.write("placement_attribution", ranked.select(*columns))


@job
def global_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the logistic model's top inputs by mean absolute contribution on the validation year.

    Saves ``logistic_model`` and writes the ranking to ``global_attribution`` as JSON and CSV.
    """
    warehouse = Warehouse(spark, output_dir)
    return publish_ranking(
        _explain_logistic(data_dir, warehouse), warehouse, "global_attribution"
    )


@job
def local_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the eight largest contributions to each validation order's logistic score.

    Saves ``logistic_model`` and writes the table ``local_attribution``.
    """
    warehouse = Warehouse(spark, output_dir)
    return warehouse.write(
        "local_attribution", _explain_logistic(data_dir, warehouse).by_row()
    )


@job
def tree_shapley_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidate: str = "boosted",
) -> DataFrame:
    """Explain the boosted model or the random forest with exact Shapley values.

    Rows with ``scope`` 'order' hold each validation order's eight largest values, in log-odds for
    the boosted model and in probability for the forest. Rows with ``scope`` 'overall' hold the 15
    largest mean absolute values. Fits and saves the candidate if it is not in ``output_dir``.
    Writes ``shapley_by_order``, and ``shapley_overall`` as JSON and CSV.
    """
    _require_tree_candidate(candidate)
    warehouse = Warehouse(spark, output_dir)
    examples = read_examples(spark, data_dir, through=VALIDATION)
    saved_model = _load_candidate(candidate, warehouse) or _fit_and_save(
        candidate, examples, warehouse
    )
    explanation = Explanation(
        saved_model, filter_splits(examples, VALIDATION), "order_id"
    )
    return _union_scopes(
        warehouse.write("shapley_by_order", explanation.by_row()),
        publish_ranking(explanation, warehouse, "shapley_overall"),
    )


@job
def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidate: str = "boosted",
    seed: int = SEED,
) -> DataFrame:
    """Measure each feature's importance as the drop in PR-AUC when its values are permuted.

    Fits and saves the candidate if it is not in ``output_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = read_examples(spark, data_dir, through=VALIDATION)
    saved_model = _load_candidate(candidate, warehouse) or _fit_and_save(
        candidate, examples, warehouse
    )
    validation = filter_splits(examples, VALIDATION)
    return permutation_losses(saved_model.model, ORDER_MODEL.features, validation, seed)


@job
def split_gain_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidate: str = "forest",
) -> DataFrame:
    """Report each feature's share of a tree model's total impurity decrease during training.

    One-hot indicators are summed per categorical feature. This needs no extra pass over the data
    but, unlike ``permutation_importance``, is biased towards high-cardinality features. Fits and
    saves the candidate if it is not in ``output_dir``.
    """
    _require_tree_candidate(candidate)
    warehouse = Warehouse(spark, output_dir)
    saved_model = _load_candidate(candidate, warehouse) or _fit_and_save(
        candidate, read_examples(spark, data_dir, through=TRAIN), warehouse
    )
    shares = saved_model.model.trees.gain_shares()
    terms = saved_model.model.encoder.terms
    records = [
        term | {"share": shares.get(index, 0.0)} for index, term in enumerate(terms)
    ]
    term_importances = create_literal_dataframe(
        spark, records, "feature string, share double"
    )
    return term_importances.groupBy("feature").agg(F.sum("share").alias("importance"))


def publish_ranking(
    explanation: Explanation, warehouse: Warehouse, name: str
) -> DataFrame:
    """Write the global ranking to the JSON report ``name`` and the CSV ``<name>_csv``."""
    ranking = warehouse.write_json(name, explanation.ranking())
    warehouse.write_csv(f"{name}_csv", ranking)
    return ranking


def _explain_logistic(data_dir: str, warehouse: Warehouse) -> Explanation:
    examples = read_examples(warehouse.spark, data_dir, through=VALIDATION)
    saved_model = _fit_and_save("logistic", examples, warehouse)
    return Explanation(
        saved_model, filter_splits(examples, VALIDATION), "order_id", centered=True
    )


def _union_scopes(by_order: DataFrame, ranking: DataFrame) -> DataFrame:
    overall = ranking.withColumnRenamed("mean_abs_contribution", "contribution")
    return by_order.select(F.lit("order").alias("scope"), "*").unionByName(
        overall.withColumn("scope", F.lit("overall")), allowMissingColumns=True
    )


def _metadata_columns(explanation: Explanation) -> list[Column]:
    return [
        F.lit(explanation.saved.kind).alias("model"),
        F.lit(explanation.unit).alias("unit"),
        F.lit(explanation.rows.count()).cast("bigint").alias("n_orders"),
    ]


def _require_tree_candidate(candidate: str) -> None:
    if candidate not in TREE_CANDIDATES:
        raise ValueError(f"The candidate must be one of {', '.join(TREE_CANDIDATES)}")


def _load_candidate(candidate: str, warehouse: Warehouse) -> SavedModel | None:
    name = f"{candidate}_model"
    return load_model(warehouse, name) if warehouse.has(name) else None


def _fit_and_save(
    candidate: str, examples: DataFrame, warehouse: Warehouse
) -> SavedModel:
    model = ORDER_MODEL.fit(candidate, examples)
    return save_model(warehouse, f"{candidate}_model", model, ORDER_MODEL.features)
