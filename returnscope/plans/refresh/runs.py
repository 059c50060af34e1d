"""The two end-to-end pipelines. Stages exchange data only through published outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.jobs import job
from returnscope.models.attribution import Explanation
from returnscope.models.periods import VALIDATION, filter_splits
from returnscope.models.recipes import ORDER_MODEL
from returnscope.models.store import load_model
from returnscope.models.training import outputs_of, train_and_select
from returnscope.operators.reshape import as_scalar_struct, document
from returnscope.plans.features.tables import (
    clean_orders,
    publish_clean_orders,
    publish_model_features,
    stored_clean_orders,
)
from returnscope.plans.loading.workbook import (
    load_order_database,
    read_published_database,
)
from returnscope.plans.modeling.explanations import publish_ranking
from returnscope.plans.quality.leakage import audit_features
from returnscope.plans.reports.catalog import publish_catalog
from returnscope.plans.reports.exploration import publish_insights, publish_rates
from returnscope.plans.reports.significance import publish_prior_return_test
from returnscope.runtime.stages import run_stage, run_stages
from returnscope.runtime.warehouse import Warehouse

DATA_METRIC_COLUMNS = (
    "n_orders",
    "n_dropped",
    "n_customers",
    "n_returns",
    "return_rate",
    "date_min",
    "date_max",
)


@job
def sheet_to_model_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Run the pipeline from the raw workbook to model features.

    The stages are ``load``, ``clean`` and ``features``. To resume an interrupted run, pass the same
    ``output_dir``. If ``stage`` is set, runs only that stage and returns its result.
    """
    warehouse = Warehouse(spark, output_dir)

    def run_cleaning() -> DataFrame:
        count_columns = ("number_of_products", "number_of_categories")
        orders = read_published_database(warehouse).at_placement()
        labeled = orders.withColumns(
            {name: F.col(name).cast("int") for name in count_columns}
        )
        return publish_clean_orders(
            warehouse.write("labeled_orders", labeled), warehouse
        )

    stages = {
        "load": lambda: load_order_database(spark, data_dir, warehouse.root),
        "clean": run_cleaning,
        "features": lambda: publish_model_features(
            stored_clean_orders(warehouse), warehouse
        ),
    }
    if stage:
        return run_stage(stages, stage)
    run_stages(warehouse, "sheet_to_model_features", stages)
    return warehouse.read("model_features")


@job
def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Run the full pipeline from labelled orders to reports, model and explanations.

    The stages are ``clean``, ``features``, ``rates``, ``ztest``, ``catalog``, ``train``,
    ``explain`` and ``insights``. Returns one row of summary metrics. To resume an interrupted run,
    pass the same ``output_dir``. If ``stage`` is set, runs only that stage and returns its result.
    """
    warehouse = Warehouse(spark, output_dir)

    def read_features() -> DataFrame:
        return warehouse.read("model_features")

    def train_model() -> DataFrame:
        audit = audit_features(ORDER_MODEL, read_features())
        outputs_of(ORDER_MODEL, warehouse).write_csv("feature_audit", audit)
        return train_and_select(
            ORDER_MODEL, ORDER_MODEL.examples(read_features()), warehouse
        )

    def explain_model() -> DataFrame:
        model = load_model(outputs_of(ORDER_MODEL, warehouse), "logistic_model")
        validation = filter_splits(ORDER_MODEL.examples(read_features()), VALIDATION)
        explanation = Explanation(model, validation, "order_id", centered=True)
        return publish_ranking(explanation, warehouse, "global_attribution")

    def generate_insights() -> DataFrame:
        model_metrics = as_scalar_struct(_read_model_metrics(warehouse))
        return publish_insights(
            warehouse.read("return_rates"), warehouse, model=model_metrics
        )

    stages = {
        "clean": lambda: clean_orders(spark, data_dir, warehouse.root),
        "features": lambda: publish_model_features(
            stored_clean_orders(warehouse), warehouse
        ),
        "rates": lambda: publish_rates(read_features(), warehouse),
        "ztest": lambda: publish_prior_return_test(read_features(), warehouse),
        "catalog": lambda: publish_catalog(read_features(), warehouse),
        "train": train_model,
        "explain": explain_model,
        "insights": generate_insights,
    }
    if stage:
        return run_stage(stages, stage)
    run_stages(warehouse, "full_refresh", stages)
    return build_refresh_summary(warehouse)


def build_refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Return the key metrics of a completed ``full_refresh`` from its published reports."""
    reports = {
        "data": warehouse.read("cleaning_report").select(*DATA_METRIC_COLUMNS),
        "test": warehouse.read("prior_return_test").select("z_statistic"),
        "model": _read_model_metrics(warehouse),
    }
    structs = {name: as_scalar_struct(report) for name, report in reports.items()}
    return document(warehouse.spark, **structs).select(
        *(f"{name}.*" for name in reports)
    )


def _read_model_metrics(warehouse: Warehouse) -> DataFrame:
    candidates = outputs_of(ORDER_MODEL, warehouse).read("candidates")
    return candidates.filter("selected").select(
        "n_train",
        "n_validation",
        "n_test",
        F.col("model").alias("selected_model"),
        "locked_threshold",
        "test_pr_auc",
        "test_roc_auc",
    )
